"""BM25 (Robertson and Zaragoza, 2009), with separate statistics for each field."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, floor, lit, log1p, log2, when


def idf(doc_freq: Column, n_docs: Column) -> Column:
    """Compute a term's inverse document frequency, which is always positive."""
    return log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def quantize_length(length: Column) -> Column:
    """Quantize a field length to one-byte precision, as search engines usually store it.

    Lengths below 40 are exact. Otherwise, ``length - 24`` keeps its four most significant bits.
    """
    dropped_bits = (floor(log2(length - 24)) - 3).cast("int")
    step = call_function("shiftleft", lit(1), dropped_bits)
    return when(length < 40, length).otherwise(length - (length - 24) % step)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` and length normalization ``b``."""

    k1: float = 1.2
    b: float = 0.75
    exact_lengths: bool = False

    def __post_init__(self):
        if not (self.k1 >= 0 and 0 <= self.b <= 1):
            raise ValueError(
                f"BM25 needs k1 >= 0 and 0 <= b <= 1, not k1={self.k1}, b={self.b}"
            )

    def score(self) -> Column:
        """Compute the BM25 score from the columns ``tf, idf, dl, coarse_dl, avgdl``."""
        tf = col("tf")
        length = col("dl" if self.exact_lengths else "coarse_dl")
        saturation = self.k1 * (1 - self.b + self.b * length / col("avgdl"))
        return col("idf") * (self.k1 + 1) * tf / (tf + saturation)
