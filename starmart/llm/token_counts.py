"""Token counts of whole documents."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import compiled
from starmart.llm.tables import texts_of


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library, read by the driver; counts are the library's, without added
    tokens, and special strings inside a text count as it does by default. A
    NULL text is an empty one. No shuffle.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches):
        for batch in batches:
            texts = texts_of(batch)
            counts = [n for _, n, _ in compiled(definition.value).encode(texts, False)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": np.concatenate([np.zeros(0, np.int64), *counts])})

    slim = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return slim.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
