"""Text fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs. For every
sample, each word draws numbers from gamma and uniform distributions that depend
on the word and the sample alone, and the word with the smallest value stands
for the text. Two texts choose the same word at the same level of weight with
the probability of their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.

All of it runs as DataFrame expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The standard error of a likeness is at most 1/16.
SAMPLES = 64
#: Samples taken from one row at a time. More of them make the generated code
#: too long for the JVM to compile.
BLOCK = 8
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """`width` bits of a hash as a number strictly between 0 and 1."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part.cast("double") + 0.5) * F.lit(2.0**-width)


def _value(sample: Column) -> Column:
    """The value of the row's `term` at `log_weight` in one sample; the smallest
    wins. It is a logarithm, and the same for all weights of one level."""
    bits = F.xxhash64("term", sample)
    more = F.xxhash64(bits)
    step = -F.log(_uniform(bits, 0, 21) * _uniform(bits, 21, 21))
    shift = _uniform(bits, 42, 22)
    height = -F.log(_uniform(more, 0, 32) * _uniform(more, 32, 32))
    level = F.floor(F.col("log_weight") / step + shift)
    return F.log(height) - step * (level - shift + 1)


def sample_terms(terms: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """Per key, `samples` consistent samples of its weighted terms.

    `terms` has the keys, term (a hash) and weight (above 0), one row for each
    term of a key. Returns the keys and `signature`, an array of numbers.
    """
    blocks = samples // BLOCK
    spread = terms.withColumn("log_weight", F.log("weight")).withColumn(
        "block", F.explode(F.array(*[F.lit(b * BLOCK) for b in range(blocks)]))
    )
    drawn = spread.groupBy(*keys, "block").agg(*[F.min(_value(F.col("block") + i)).alias(f"s{i}") for i in range(BLOCK)])
    values = F.array(*[F.hash(f"s{i}") for i in range(BLOCK)])
    by_block = F.array_sort(F.collect_list(F.struct("block", values.alias("values"))))
    return drawn.groupBy(*keys).agg(F.flatten(F.transform(by_block, lambda b: b["values"])).alias("signature"))


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The keys of `texts` and `signature`, one row for each distinct key.

    Rows of equal keys count as one text. White space at either end of a text
    adds an empty word, and a null or empty text is one empty word. Input that is already partitioned by
    some of the keys is not shuffled again.
    """
    words = F.explode(F.split(F.coalesce(text, F.lit("")), WORD_BREAK))
    terms = texts.select(*keys, words.alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    return sample_terms(terms.groupBy(*keys, "term").agg(F.count("*").alias("weight")), keys, samples)


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures (0 to 1)."""
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda x: x)
    return F.size(same) / F.size(one)


def as_text(signature: Column) -> Column:
    """The signature as a hexadecimal string, eight digits for each sample."""
    return F.array_join(F.transform(signature, lambda x: F.right(F.lpad(F.hex(x.cast("long")), F.lit(16), F.lit("0")), F.lit(8))), "")
