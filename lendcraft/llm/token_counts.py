"""Token counts of whole texts by rank-synchronous merging.

Words are held as ragged NumPy arrays; in every round each word applies its
lowest-ranked pair at the same time, and the symbols that survive are counted.
No token sequence of a text is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendcraft.llm.arrays import row_sums
from lendcraft.llm.bpe import encoder, slices


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """How many tokens a byte-level tokenizer file gives each text; NULL and empty give 0.

    Special strings inside a text count as one token each; none are added.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(tokenizer_path)
        for batch in batches:
            counts = []
            for texts in slices(batch):
                rows, ends = coder.word_rows(texts)
                counts.append(row_sums(np.diff(coder.ends)[rows], ends))
            yield pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return count(text)
