"""Readers, decoders and sinks for posts, stream records, signals and cost reports."""
