"""Token counts of texts, through a stored cache of counts by content.

A count is filed under the digest of the text and the digest of the tokenizer file.  Only texts
without a stored count are encoded, each distinct one once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm.bpe import _Memo
from tablewash.llm.rows import KEY, in_slices, kept_in_worker, keyed, store

CACHE = "content string, tokenizer string, n_tokens long"
#: A space between two white-space characters; elsewhere, words split at spaces encode by themselves.
_INNER_SPACE = re.compile(r"\s \s")


def _counter(path: str):
    """Counts a text's tokens from the counts of its words, kept between texts."""
    library = Tokenizer.from_file(path)
    words = _Memo(lambda word: len(library.encode(word, add_special_tokens=False).ids))

    def count(text: str) -> int:
        if _INNER_SPACE.search(text):
            return len(library.encode(text, add_special_tokens=False).ids)
        first, *others = text.split(" ")
        return (words[first] if first else 0) + sum(map(words.__getitem__, [" " + word for word in others]))

    return count


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, seen = kept_in_worker(_counter, path), set()  # equal rows come to one task
        for batch in in_slices(batches):
            new = {c: k for k, c in enumerate(batch.column("content").to_pylist()) if c not in seen}
            seen.update(new)
            texts = batch.column("bytes").take(pa.array(new.values(), pa.int64())).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.string()), pa.array([count(t.decode()) for t in texts], pa.int64())], ["content", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, path: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text, by the byte-level BPE tokenizers file ``path``.

    ``cache`` is a Parquet folder that holds counts from earlier calls, possibly of other tables
    and tokenizers; it is created if absent.  Returns one row per document: ``id``, ``n_bytes``
    and ``n_tokens`` (no special tokens added).  NULL counts as empty.  Several calls may append at
    once: a count stored twice is the same.
    """
    spark = docs.sparkSession
    with open(path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    stored = lambda: (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
                      .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))

    source = keyed(docs, id_col, text_col)
    rows = store(source.select(*KEY, "id", F.length("bytes").cast("long").alias("n_bytes"), F.sha2("bytes", 256).alias("content")), "token_counts")
    missing = rows.join(stored(), "content", "left_anti").groupBy("content").agg(F.min(F.struct(*KEY)).alias("owner"))
    texts = source.select(*KEY, "bytes").join(missing.select("content", "owner.*").hint("shuffle_hash"), KEY)
    counted = texts.select("content", "bytes").mapInArrow(_encode(path), "content string, n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return rows.join(stored(), "content").select("id", "n_bytes", "n_tokens")
