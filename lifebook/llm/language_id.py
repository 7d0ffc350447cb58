"""Tell a text's language by which language's dictionary compresses it best.

For each language, some labelled texts become a raw-content dictionary of a Zstandard compressor.
A text is cut into blocks of whole length, every block is compressed with every dictionary, and the
language with the smallest total wins.  If the runner-up needs hardly more bytes, the text is rejected.

A text without letters, such as one of signs and emoji only, gets language `und`, score 0, and is rejected, as NULL is.  Equal sizes are
settled by the languages' names, and such a text is rejected.  Repeated rows have a row each.  No documents give no
rows, and without labelled texts everything is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from lifebook.llm.textunits import small_batches, string_array

UNKNOWN = "und"
DICTIONARY_BYTES = 32 * 1024
# Of each language, so many labelled texts at most, and so much of each, are read for its dictionary.
SAMPLE_TEXTS, SAMPLE_CHARS = 150, 8_000
BLOCK_BYTES = 4096
LEVEL = 6


def letters_only(texts: pa.StringArray) -> pa.StringArray:
    """Lower-case words with single spaces between them; anything but letters is a space."""
    return pc.ascii_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " "), characters=" ")


def learn_dictionaries(labelled: DataFrame, key: str = "doc_id") -> dict[str, bytes]:
    """Dictionary text by language, from `text` and `lang` of a bounded sample of rows.

    The sample is fixed by a hash of `key`, so it does not depend on how the rows are stored.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).withColumn("text", F.substring("text", 1, SAMPLE_CHARS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64(key), "text")
    picked = rows.select("lang", "text", F.row_number().over(order).alias("_n")).filter(F.col("_n") <= SAMPLE_TEXTS)
    texts: dict[str, list[str]] = {}
    for r in sorted(picked.collect(), key=lambda r: (r["lang"], r["_n"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    joined = {lang: " ".join(letters_only(pa.array(ts)).to_pylist()).encode() for lang, ts in texts.items()}
    return {lang: text[:DICTIONARY_BYTES] for lang, text in joined.items() if text.strip()}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard as z

        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            d = z.ZstdCompressionDict(dictionaries[lang], dict_type=z.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            self.compressors.append(z.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False))

    def sizes(self, text: bytes) -> np.ndarray:
        """Compressed bytes of the whole text, by language."""
        blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors], float)

    def classify(self, text: str) -> tuple[str, float, float]:
        """(language, score from 0 to 1, margin): the margin is what the runner-up needs more, as a share."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        size = self.sizes(text.encode())
        best = int(np.argmin(size))
        others = np.delete(size, best)
        margin = float(others.min() / size[best] - 1) if len(others) else 1.0
        # Shares of the languages if each per cent of size makes a text half as likely.
        return self.languages[best], float(1 / np.exp2(100 * (1 - size / size[best])).sum()), margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> DataFrame:
    """Add `lang_pred`, `score` and `accepted` to documents with a `text`; such columns are replaced."""
    added = ["lang_pred", "score", "accepted"]
    docs = docs.drop(*added)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in small_batches(batches):
            found = [classifier.classify(t) for t in letters_only(string_array(batch.column("text"))).to_pylist()]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                   pa.array([f[2] >= min_margin and f[0] != UNKNOWN for f in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *new], [*columns, *added])

    kinds = [StringType(), DoubleType(), BooleanType()]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *map(StructField, added, kinds)]))
