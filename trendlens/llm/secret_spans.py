"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that adds what they miss."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trendlens.llm.storage import stored

#: Kinds of fixed patterns in the order of ties: pattern, group whose length counts, least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: A quick test per kind: texts without such a part have no match.
_HINTS = {"assign": re.compile(r"[:=]"), "access": re.compile("AKIA"), "hex": re.compile(r"[0-9a-f]{24}")}
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
KEYWORD = re.compile(r"(?i)pass|secret|token|key|pwd|auth|credential")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Token shapes: 12 forms in 6 lengths; a neighbour that does not exist has the shape NONE.
FORMS, LENGTHS = 12, (4, 8, 12, 20, 32)
NONE = FORMS * (len(LENGTHS) + 1)
FILES = 4
#: Places of the neighbours whose words count, and tokens on each side in a training window.
NEAR, REACH = (-3, -2, -1, 1, 2), 11
#: Settings in which secrets (*) stand; in the last ones no keyword tells.
SETTINGS = (
    '{"client_key": "*", "id": 7}', '"auth": {"value": "*"}', "<credential>*</credential>", "aws_secret_access_key = *",
    "PRIVATE_KEY=*", "export DB_PWD='*'", "pwd: *", "login --password * --verbose", "curl -u admin:* -X GET", "mysql -p * -h db",
    "Authorization: Bearer *", "Authorization: Basic *", "https://user:*@host.example/path", "postgres://app:*@db.internal:5432/main",
    "my password is *", "the key is *", "use this token * to sign in", '"*"', "= *",
)
#: Settings in which the same characters are no secret: addresses, versions, pictures and numbers of things.
HARMLESS = (
    "https://site.example/watch?v=*", "https://site.example/*/page", 'src="/img/*.png"', "sha256:*", "commit *", "version *",
    'id="*"', "order number *", "file *.txt", "build * passed", "etag: *", "isbn *",
)


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the fixed patterns' matches, by start and then kind."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if _HINTS[kind].search(text):
            found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def shape(token: str) -> int:
    """A token's form (case, digits, hex, keyword, sign) and length as one number."""
    letters = token.isalpha()
    if len(token) == 1 and not token.isalnum():
        form = 0 if token in ":=" else 1 if token in "\"'`" else 2
    elif len(token) < 24 and KEYWORD.search(token):
        form = 3
    elif letters:
        form = 4 if token.islower() else 5 if token[1:].islower() else 6 if token.isupper() else 7
    elif token.isdigit():
        form = 8
    elif re.fullmatch("[0-9a-f]+", token):
        form = 9
    elif re.search("[0-9]", token) and re.search("[A-Za-z]", token):
        form = 10
    else:
        form = 11
    return form * (len(LENGTHS) + 1) + sum(len(token) > n for n in LENGTHS)


def word(token: str) -> str:
    """A token as a neighbour knows it: a short word or sign in lower case, all keywords as one, empty for anything else."""
    if len(token) < 24 and KEYWORD.search(token):
        return "key"
    return token.lower() if len(token) <= 20 and not re.search("[0-9]", token) else ""


def file_kind(text: str) -> int:
    """Whether a text holds assignments or brackets of code: a feature all its tokens share."""
    return 2 * ("=" in text) + ("{" in text or ";" in text)


def windows(text: str, secrets: list[tuple[int, int]], points: list[int], file: int) -> Iterator[dict]:
    """The tokens around each of ``points`` as shapes, words and labels; short texts are filled up with NONE."""
    places = [m.span() for m in TOKEN.finditer(text)]
    edge = REACH + max(map(abs, NEAR))
    labels = np.full(len(places) + 2 * edge, OUTSIDE)
    starts = np.array([a for a, _ in places])
    for a, b in secrets:
        at, end = np.searchsorted(starts, [a, b]) + edge
        if end > at and labels[at] == OUTSIDE:
            labels[at], labels[at + 1 : end] = BEGIN, INSIDE
    for point in points:
        at = int(np.searchsorted(starts, point))
        tokens = [text[slice(*places[i])] if 0 <= i < len(places) else None for i in range(at - edge, at + edge)]
        yield {
            "file": file,
            "shapes": [NONE if t is None else shape(t) for t in tokens],
            "words": [word(t or "") for t in tokens],
            "labels": labels[at : at + 2 * edge].tolist(),
        }


def disguised(secret: str, draw: random.Random) -> str:
    """Another secret made from a known one: in hexadecimal, letters of both cases, or parts with dots between."""
    digest = hashlib.sha512(f"{secret}{draw.random()}".encode())
    mixed = base64.b64encode(digest.digest(), b"-_").decode().strip("=-_")
    long = draw.randint(10, 40)
    return draw.choice([secret, digest.hexdigest()[:long], digest.hexdigest()[:long].upper(), mixed[:long], mixed[:long], f"{mixed[:12]}.{mixed[12:40]}.{mixed[40:60]}"])


def examples(text: str, seed: int, settings: tuple[str, ...] = SETTINGS) -> Iterator[dict]:
    """Labelled windows made from one text, the same for the same seed.

    Some show the text as it is. In others a secret that the patterns know moves
    into another setting, or something harmless stands in a secret's place.
    """
    draw, known = random.Random(seed), []
    for kind, (pattern, group, least) in PATTERNS.items():
        if _HINTS[kind].search(text):
            known += [m.span(group) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known.sort()
    file = file_kind(text)
    yield from windows(text, known, [a for a, _ in draw.sample(known, min(2, len(known)))] + [draw.randrange(len(text) + 1) for _ in range(2)], file)
    words = text.split()
    plain = [w for w in (draw.choice(words) for _ in range(40 if words else 0)) if not any(p.search(w) for p, _, _ in PATTERNS.values())]

    def placed(setting: str, value: str, secret: bool) -> Iterator[dict]:
        before, _, after = setting.partition("*")
        left, right = (" ".join(draw.sample(plain, min(8, len(plain)))) for _ in range(2))
        start = len(left) + 1 + len(before)
        whole = f"{left} {before}{value}{after} {right}"
        return windows(whole, [(start, start + len(value))] if secret else [], [start], file | file_kind(whole))

    if known:
        secret = text[slice(*draw.choice(known))]
        for setting in draw.sample(settings, min(4, len(settings))):
            yield from placed(setting, disguised(secret, draw), True)
        for setting in draw.sample(HARMLESS, 2):
            yield from placed(setting, disguised(secret, draw), False)
    for setting in draw.sample(settings, min(2, len(settings))):
        if "@" not in setting and plain:  # any word may be a password in an address
            yield from placed(setting, draw.choice([*plain, str(draw.randrange(10**6))]), False)


class SecretTagger:
    """Scores labels by a token's shape, its neighbours' shapes and words, the kind of file, and the label before."""

    def __init__(self):
        self.words: dict[str, int] = {}
        self.move = np.zeros((3, 3))
        self.move[OUTSIDE, INSIDE] = -20.0
        self._clear()

    def _clear(self) -> None:
        sizes = [NONE + 1] * 3 + [FILES] + [len(self.words) + 1] * len(NEAR)
        self.tables = [np.zeros((size, 3)) for size in sizes]
        self._known: dict[str, int] = {}

    def _features(self, shapes: np.ndarray, words: np.ndarray, file: np.ndarray | int, edge: int) -> list[np.ndarray]:
        """Rows of the tables for every token but ``edge`` at both ends."""
        size = shapes.shape[-1] - 2 * edge

        def beside(of: np.ndarray, step: int) -> np.ndarray:
            return of[..., edge + step : edge + step + size]

        own = beside(shapes, 0)
        return [own, beside(shapes, -1), beside(shapes, 1), np.broadcast_to(file, own.shape), *(beside(words, step) for step in NEAR)]

    def emissions(self, text: str) -> np.ndarray:
        """A score for each token and label."""
        tokens, many = TOKEN.findall(text), len(self.words) + 1
        if len(self._known) > 500_000:
            self._known.clear()
        for token in set(tokens).difference(self._known):
            self._known[token] = shape(token) * many + self.words.get(word(token), 0)
        edge = max(map(abs, NEAR))
        found = np.full(len(tokens) + 2 * edge, NONE * many)
        found[edge : edge + len(tokens)] = np.fromiter(map(self._known.__getitem__, tokens), np.int64, len(tokens))
        shapes, words = np.divmod(found, many)
        return sum(table[at] for table, at in zip(self.tables, self._features(shapes, words, file_kind(text), edge)))

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Best labels of a run that starts and ends beside tokens outside of secrets."""
        best, back = scores[0] + self.move[OUTSIDE], []
        for row in scores[1:]:
            paths = best[:, None] + self.move
            back.append(paths.argmax(0))
            best = paths.max(0) + row
        label = int((best + self.move[:, OUTSIDE]).argmax())
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1])

    def labels(self, text: str) -> np.ndarray:
        """The best label of every token of a whole text.

        A best path has a secret only where the tagged tokens together score
        higher than if they were outside. Viterbi runs on the tokens that some
        such interval may hold, with the same result as over the whole text.
        """
        scores = self.emissions(text)
        labels = np.full(len(scores), OUTSIDE)
        if not len(scores):
            return labels
        most = self.move.max() - self.move[OUTSIDE, OUTSIDE]
        sums = np.concatenate([[0], np.cumsum(scores[:, 1:].max(1) - scores[:, OUTSIDE] + most)])
        open_ = np.maximum.accumulate(sums[:0:-1])[::-1] + most >= np.minimum.accumulate(sums[:-1])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], open_.astype(int), [0]])))
        for a, b in edges.reshape(-1, 2).tolist():
            labels[a:b] = self._viterbi(scores[a:b])
        return labels

    def spans(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of every tagged secret in a whole text."""
        labels = self.labels(text)
        if not labels.any():
            return []
        places, found = [m.span() for m in TOKEN.finditer(text)], []
        for i in np.flatnonzero(labels).tolist():
            start, end = places[i]
            if labels[i] == INSIDE and found:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
        return found

    def fit(self, rows: list[dict], steps: int = 80, rate: float = 0.2) -> None:
        """Learn from :func:`examples` (log likelihood, Adam); without any secret among them nothing is ever tagged."""
        seen_words = Counter(w for row in rows for w in set(row["words"]) if w)
        self.words = {w: i for i, w in enumerate(sorted(w for w, n in seen_words.items() if n > 2), 1)}
        self._clear()
        if not any(max(row["labels"]) for row in rows):
            self.tables[0][:, OUTSIDE] = 50.0
            return
        edge = max(map(abs, NEAR))
        gold = np.array([row["labels"] for row in rows])[:, edge:-edge]
        words = np.array([[self.words.get(w, 0) for w in row["words"]] for row in rows])
        shapes, files = np.array([row["shapes"] for row in rows]), np.array([row["file"] for row in rows])
        features = self._features(shapes, words, files[:, None], edge)
        flat, (n, length), eye = [at.ravel() for at in features], gold.shape, np.eye(3)
        weights = [*self.tables, self.move]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            scores = sum(table[at] for table, at in zip(self.tables, features))
            seen, move = np.exp(scores - scores.max(-1, keepdims=True)).transpose(1, 0, 2), np.exp(self.move)
            ahead, behind, scale = np.empty_like(seen), np.ones_like(seen), np.empty((length, n, 1))
            for t in range(length):
                ahead[t] = (ahead[t - 1] @ move if t else move[OUTSIDE]) * seen[t]
                scale[t] = ahead[t].sum(1, keepdims=True)
                ahead[t] /= scale[t]
            for t in range(length - 2, -1, -1):
                behind[t] = (behind[t + 1] * seen[t + 1]) @ move.T / scale[t + 1]
            error = eye[gold] - (ahead * behind).transpose(1, 0, 2)
            moves = np.zeros((3, 3))
            for t in range(1, length):
                moves += eye[gold[:, t - 1]].T @ eye[gold[:, t]] - move * (ahead[t - 1].T @ (seen[t] * behind[t] / scale[t]))
            sides = [np.ascontiguousarray(error[:, :, k]).ravel() for k in range(3)]
            grads = [np.stack([np.bincount(at, side, len(table)) for side in sides], 1) for table, at in zip(self.tables, flat)]
            for i, (w, g) in enumerate(zip(weights, [*grads, moves])):
                g = g / n - 1e-4 * w
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.01 * (g * g - second[i])
                w += rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-6)
            self.move[OUTSIDE, INSIDE] = -20.0


def train(docs: DataFrame, rows: int = 800) -> SecretTagger:
    """A tagger fitted to examples from at most ``rows`` different texts, half of them with assignments or keys.

    Tasks make the examples, so the driver gets a few short windows of each
    text, however long it is.
    """
    text = F.coalesce("text", F.lit(""))
    likely = text.rlike(r"AKIA|[0-9a-f]{24}|[:=] ?[\"']?[A-Za-z0-9+/_.-]{8}")
    marks = stored(docs.select(F.xxhash64(text).alias("seed"), likely.alias("likely")).distinct(), "secret_marks")
    picked = marks.where("likely").orderBy("seed").limit(rows // 2).unionByName(marks.where("not likely").orderBy("seed").limit(rows // 2))
    # At most ``rows`` hashes are broadcast.
    texts = docs.select(F.xxhash64(text).alias("seed"), text.alias("text")).join(F.broadcast(picked.select("seed")), "seed")

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [{"seed": seed, **row} for seed, t in zip(part["seed"], part["text"]) for row in examples(t, int(seed))]
            yield pd.DataFrame(found, columns=["seed", "file", "shapes", "words", "labels"])

    schema = "seed long, file int, shapes array<int>, words array<string>, labels array<int>"
    found = texts.dropDuplicates(["seed"]).mapInPandas(made, schema).toPandas().sort_values("seed", kind="stable")
    tagger = SecretTagger()
    tagger.fit(found.to_dict("records"))
    return tagger


def find_secrets(text: Column, tagger: SecretTagger) -> Column:
    """An array of (kind, start, end) in code points, by start: pattern matches, and ``tagged`` spans apart from them.

    Null counts as empty, which has no secrets.
    """

    @pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([all_spans(t, tagger) for t in texts], dtype=object)

    return apply(F.coalesce(text, F.lit("")))


def all_spans(text: str, tagger: SecretTagger) -> list[dict]:
    fixed = pattern_spans(text)
    more = [(a, "tagged", b) for a, b in tagger.spans(text) if all(b <= start or end <= a for start, _, end in fixed)]
    return [{"kind": kind, "start": a, "end": b} for a, kind, b in sorted(fixed + more, key=lambda s: (s[0], s[1] == "tagged"))]
