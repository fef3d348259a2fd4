"""Byte-level BPE encoding and decoding of whole texts with DuckDB queries inside Spark tasks.

A task splits its texts into pieces and encodes each distinct piece once.  The pieces become rows of
(word, place, token), one row per byte at first.  A recursive query joins neighbouring tokens to the
merge table and contracts the leftmost pair of the lowest rank in every word, until no pair can merge.
Decoding joins the ids to their bytes and puts them together by an ordered aggregation.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from functools import cache, lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logsift.llm.texts import map_texts

#: White space as Unicode defines it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
TWO_SPACES = re.compile(f"[{SPACE}][{SPACE}]")

#: Pieces whose rows one recursive query holds at once, and encoded words in each of a worker's two memories.
PIECES, REMEMBERED = 20_000, 250_000

#: One row per token.  A word that still has a mergeable pair gets its best one (rank and place in one
#: number, so the lowest rank wins and then the leftmost place); a word without one is done.  Rows stay in
#: the order of word and place, so a neighbour is the next row; the query fails if that ever breaks.
ENCODE_SQL = """
WITH RECURSIVE state(word, place, token, done) AS (
  SELECT word, place, token, false FROM symbols
  UNION ALL
  SELECT word, place, token, best IS NULL
  FROM (
    SELECT s.word, s.place, best,
           CASE WHEN s.place = best & 4294967295 THEN (best >> 32)::INTEGER ELSE s.token END AS token,
           coalesce(s.word_before = s.word AND s.place_before = best & 4294967295, false) AS merged_away
    FROM (SELECT word, place, token, lag(word) OVER () AS word_before, lag(place) OVER () AS place_before
          FROM state WHERE NOT done) s
    LEFT JOIN (
      SELECT p.word, min((m.merged::BIGINT << 32) | p.place) AS best
      FROM (SELECT word, place, token, lead(token) OVER () AS next_token, lead(word) OVER () AS next_word,
                   lead(place) OVER () AS next_place
            FROM state WHERE NOT done) p
      JOIN merges m ON m.first = p.token AND m.second = p.next_token
      WHERE CASE WHEN p.next_word < p.word OR (p.next_word = p.word AND p.next_place <= p.place)
                 THEN error('token rows are out of order')::BOOLEAN ELSE p.next_word = p.word END
      GROUP BY p.word) b ON b.word = s.word)
  WHERE NOT merged_away)
SELECT word, list(token ORDER BY place) AS ids FROM state WHERE done GROUP BY word ORDER BY word
"""

#: Bytes travel as the Latin-1 characters of the same codes, which text functions can join.
DECODE_SQL = """
SELECT text, array_to_string(list(v.bytes ORDER BY place), '') AS bytes
FROM ids JOIN vocabulary v USING (token) GROUP BY text ORDER BY text
"""


@cache
def piece_pattern() -> re.Pattern:
    """Contractions, words, numbers and other signs with at most one space before them, and white space."""
    ranges: dict[str, list[str]] = {"L": [], "N": []}
    start, kind = 0, ""
    for code in range(0x110001):
        now = unicodedata.category(chr(code))[0] if code < 0x110000 else ""
        if now != kind:
            if kind in ranges:
                ranges[kind].append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start, kind = code, now
    letters, numbers = ("".join(ranges[k]) for k in "LN")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACE}{letters}{numbers}]+"
        f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


class Coder:
    """Encodes and decodes by one rank file; keeps its DuckDB tables and recent words for a worker's lifetime."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.ranks = ranks
        self.whole = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*pairs))
        self._store("merges", pa.table({"first": first, "second": second, "merged": merged}))
        self._store("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks]}))

    def _store(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as 32-bit integers; a piece that is a token itself is not split."""
        out = [self.whole.get(p, b"") for p in pieces]
        split = [i for i, ids in enumerate(out) if not ids and pieces[i]]
        for start in range(0, len(split), PIECES):
            part = split[start : start + PIECES]
            lengths = np.array([len(pieces[i]) for i in part])
            codes = np.frombuffer(b"".join([pieces[i] for i in part]), np.uint8)
            first = np.repeat(np.cumsum(lengths) - lengths, lengths)
            symbols = pa.table({
                "word": np.repeat(np.arange(len(part), dtype=np.int32), lengths),
                "place": (np.arange(len(codes)) - first).astype(np.int32),
                "token": self.byte_ids[codes],
            })
            found = self._query(ENCODE_SQL, "symbols", symbols)["ids"].combine_chunks()
            ids = found.flatten().to_numpy().tobytes()
            ends = (4 * np.cumsum(found.value_lengths().to_numpy())).tolist()
            for i, begin, end in zip(part, [0, *ends], ends):
                out[i] = ids[begin:end]
        return out

    def _learn(self, words: set[str]) -> None:
        """Make sure that ``words`` are remembered.

        When the memory is full it becomes the earlier one, from which words still in use are taken back, so
        only words that have not occurred for long are forgotten.
        """
        if len(self.words) > REMEMBERED:
            self.words, self.earlier = {}, self.words
        missing = words.difference(self.words)
        known = missing.intersection(self.earlier)
        self.words.update(zip(known, map(self.earlier.__getitem__, known)))
        new = list(missing - known)
        pieces = list(map(piece_pattern().findall, new))
        distinct = list(set(chain.from_iterable(pieces)))
        ids = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct])))
        self.words.update((word, b"".join([ids[p] for p in found])) for word, found in zip(new, pieces))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.

        A text is cut before single spaces, which no piece crosses, so that each distinct word is looked up;
        a text with white space in a row is cut into pieces as a whole.
        """
        cut = []
        for text in texts:
            if TWO_SPACES.search(text):
                cut.append(piece_pattern().findall(text))
            else:
                head, *rest = text.split(" ")
                cut.append([head, *[" " + w for w in rest]])
        self._learn(set(chain.from_iterable(cut)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        lengths = np.array([len(x) for x in ids], np.int64)
        rows = pa.table({
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), lengths),
            "place": np.concatenate([np.arange(n, dtype=np.int32) for n in [*lengths, 0]]),
            "token": np.concatenate([*ids, np.empty(0, np.int32)]),
        })
        found = self._query(DECODE_SQL, "ids", rows)
        out = [b""] * len(ids)
        for text, value in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            out[text] = value.encode("latin-1")
        return out


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> Coder:
    return Coder(rank_file)


def byte_pair_tokens(
    spark: SparkSession, docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
    decode: bool = True,
) -> DataFrame:
    """Encode every whole text by the ranks in ``rank_path`` (a file the driver can open) and decode the ids again.

    Returns (doc_id, ids ARRAY<INT>, decoded BINARY), the last only if ``decode``.  Null and empty texts have no
    ids; repeated rows and null ids are kept as they are; other input columns are ignored.
    """
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def each(texts: list[bytes]) -> tuple:
        own = coder(ranks.value)
        ids = own.encode([t.decode("utf-8", "replace") for t in texts])
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = np.concatenate([*ids, np.empty(0, np.int32)])
        coded = pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))
        if not decode:
            return (coded,)
        decoded = []
        start = size = 0
        for i, x in enumerate(ids):  # a bounded number of token rows at once
            size += len(x)
            if size > 500_000 or i + 1 == len(ids):
                decoded += own.decode(ids[start : i + 1])
                start, size = i + 1, 0
        return coded, pa.array(decoded, pa.binary())

    schema = "ids ARRAY<INT>, decoded BINARY" if decode else "ids ARRAY<INT>"
    return map_texts(docs, {"doc_id": id_col}, text_col, schema, each, at_once=3 << 20)
