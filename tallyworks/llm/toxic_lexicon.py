"""Lexicon for the abuse grammar: seed words for each class, plus insults learned from labelled documents."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    least,
    lit,
    log,
    try_divide,
    when,
)

from tallyworks.llm import arrays
from tallyworks.llm.words import fold, split_words
from tallyworks.scratch import stage

# Common English, German, French and Spanish words by class. "t" and "ll" are the suffixes of "isn't" and "I'll".
SEED_WORDS = {
    "insult": (
        "idiot idiots moron morons imbecile stupid dumbass loser losers scum scumbag pathetic worthless disgusting "
        "bastard asshole dummkopf trottel abschaum arschloch crétin connard abruti imbécile idiota estúpido imbécil"
    ),
    "violence": "kill murder hurt stab strangle shoot torture töten umbringen tuer étrangler matar matarte apuñalar",
    "intent": "will ll gonna going shall should werde werden vais allons voy vamos",
    "target": "you your yours yourself yourselves dich dir euch tu toi vous tú usted ustedes",
    "negator": "not no never nor nobody t nicht kein keine nie pas jamais nunca ni",
    "reporter": "said says called calls wrote told claimed quoted reported sagte nannte schrieb dit écrit dijo llamó",
    "speaker": "i we ich wir je j nous yo nosotros",
    "turn": "but however aber sondern mais pero sino",
}

# Minimum Laplace-smoothed precision for a learned word to be classed as an insult rather than a slight.
INSULT_PRECISION = 0.96

_WORD_STATS_SCHEMA = "word string, toxic long, clean long, before long, after long"


def _compute_word_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-block word stats: toxic and clean document counts, and bitmaps of hashed neighbours in toxic text."""
    for block in arrays.iter_text_blocks(batches):
        words = split_words(fold(block["text"]))
        doc_indices = arrays.offsets_to_run_ids(words.offsets)
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        pairs = np.sort(words.codes.astype(np.int64) << 32 | doc_indices)
        pairs = pairs[arrays.run_offsets(pairs)[:-1]]
        counts = np.bincount(
            (pairs >> 32) * 2 + is_toxic[pairs & 0xFFFFFFFF],
            minlength=2 * len(words.terms),
        )

        bits = (np.uint64(1) << words.term_hashes() % 64).view(np.int64)[words.codes]
        neighbours = np.zeros((2, len(words.terms)), np.int64)
        for bitmaps, shift in zip(neighbours, (1, -1)):
            mask = is_toxic[doc_indices] & (
                np.roll(np.append(doc_indices, -1), shift)[:-1] == doc_indices
            )
            np.bitwise_or.at(bitmaps, words.codes[mask], np.roll(bits, shift)[mask])
        columns = [
            words.terms.cast(pa.string()),
            counts[1::2],
            counts[::2],
            *neighbours,
        ]
        yield pa.record_batch(columns, ["word", "toxic", "clean", "before", "after"])


def _estimate_cardinality(bitmap_col: str) -> Column:
    """Estimate the distinct count from a 64-bit bitmap by linear counting; null if the bitmap is saturated."""
    return F.round(-64 * log(1 - bit_count(bit_or(bitmap_col)) / 64))


def learn_insults(
    labelled_df: DataFrame, min_precision: float, most_words: int
) -> dict[str, str]:
    """Classify each word whose toxic document rate reaches ``min_precision`` and is statistically significant.

    The result is never truncated: a ``ValueError`` is raised if more than ``most_words`` words qualify.

    ``labelled_df`` has ``text`` and ``toxic`` columns and is counted in full. A word's toxic count is capped at its
    number of distinct neighbours, so duplicates of one toxic document do not get its harmless words flagged.
    """
    toxic, clean = col("toxic"), col("clean")
    stats = (
        labelled_df.select("text", "toxic")
        .mapInArrow(_compute_word_stats, _WORD_STATS_SCHEMA)
        .groupBy("word")
    )
    support = least(
        F.sum("toxic"), _estimate_cardinality("before"), _estimate_cardinality("after")
    )
    stats = stage(
        stats.agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            support.alias("credit"),
        )
    )
    base_rate, vocab_size = stats.agg(
        try_divide(F.sum(toxic), F.sum(toxic + clean)), count("*")
    ).first()
    if not 0 < (base_rate or 0) < 1:
        return {}

    support = col("credit")
    rate = try_divide(support, support + clean)
    # Chernoff bound: the probability of a rate this high occurring by chance is at most exp(-significance).
    significance = support * log(rate / base_rate) + coalesce(
        clean * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    significant_df = stats.filter(
        (rate >= max(min_precision, base_rate)) & (significance >= math.log(vocab_size))
    )
    word_class = when(
        (support + 1) / (support + clean + 2) >= INSULT_PRECISION, "insult"
    ).otherwise("slight")
    learned_words = significant_df.select("word", word_class).take(most_words + 1)
    if len(learned_words) > most_words:
        raise ValueError(
            f"Over {most_words} words mark toxic documents; raise most_words or the precision"
        )
    return dict(sorted(learned_words))
