"""Training-data operators over a corpus of documents: encoding, fingerprints, scoring, deduplication, mixing, packing."""
