"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

A lexicon maps words to classes, and :mod:`tallyworks.llm.transducers` assigns each clause a pattern such as
"aimed threat" or "insult negated". Pattern weights are rates: a document is non-toxic with probability
``exp(-total)``, where the total is the sum of its clause rates and a background rate. Training on labelled documents
extends the lexicon and re-estimates the weights, using the grammar's default weights as the prior.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if

from tallyworks.llm import arrays
from tallyworks.llm.frames import (
    bounded_sample,
    text_workspace,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tallyworks.llm.toxic_lexicon import SEED_WORDS, learn_insults
from tallyworks.llm.transducers import (
    ABUSE_CLASSES,
    WORD_CLASSES,
    Grammar,
    build_abuse_grammar,
)
from tallyworks.llm.words import fold, split_words
from tallyworks.scratch import stage

# Strength of the prior (the grammar's default weights), as a pseudo-count of clauses per pattern.
_PRIOR_CLAUSES = 2.0
# Long texts often use slights harmlessly, so normalize by length: a slight's weight is halved at this word count.
_LENGTH_NORM_WORDS = 500
_PAUSE_CLASS_ID = WORD_CLASSES.index("pause")
_CLAUSE_TERMINATOR_TABLE = bytes(byte in b".!?;\n" for byte in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """A word-to-class lexicon, a weighted grammar, and a background rate for toxicity not explained by any clause."""

    lexicon: Mapping[str, str]
    grammar: Grammar
    background: float = 0.02

    @classmethod
    def untrained(cls) -> "ToxicityModel":
        """Build a model from the seed words and the grammar's default weights."""
        return cls(
            {
                word: kind
                for kind, words in SEED_WORDS.items()
                for word in words.split()
            },
            build_abuse_grammar(),
        )

    def count_patterns(self, texts: pa.Array) -> np.ndarray:
        """Count the clauses matching each pattern per text. Column 0 holds the bit length of the word count."""
        normalized = fold(texts)
        words, (data, text_offsets) = split_words(normalized), arrays.flatten_bytes(
            normalized
        )
        lexicon_ids = pc.index_in(
            words.terms, pa.array(self.lexicon.keys(), words.terms.type)
        ).fill_null(len(self.lexicon))
        classes = np.array(
            [*map(WORD_CLASSES.index, self.lexicon.values()), 0], np.uint8
        )[lexicon_ids][words.codes]

        clause_ends = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_CLAUSE_TERMINATOR_TABLE), bool)
        )
        clause_offsets = np.searchsorted(
            words.starts, np.sort(np.concatenate([text_offsets, clause_ends]))
        )
        # Every pattern requires an abusive word, so clauses without one can be skipped.
        abusive_indices = np.flatnonzero(
            np.isin(classes, [WORD_CLASSES.index(kind) for kind in ABUSE_CLASSES])
        )
        candidates = np.unique(
            np.searchsorted(clause_offsets, abusive_indices, "right")
        )
        text_indices = (
            np.searchsorted(words.offsets, clause_offsets[candidates - 1], "right") - 1
        )

        comma_flags = np.zeros(len(classes) + 1, np.uint8)
        comma_flags[np.searchsorted(words.starts, np.flatnonzero(data == ord(",")))] = 1

        counts = np.zeros((len(texts), len(self.grammar.patterns)), np.int32)
        transitions = self.grammar.moves
        for text_index, start, stop in zip(
            text_indices, clause_offsets[candidates - 1], clause_offsets[candidates]
        ):
            state = 0
            for word_class, after_comma in zip(
                classes[start:stop].tobytes(), comma_flags[start:stop].tobytes()
            ):
                state = transitions[
                    transitions[state][_PAUSE_CLASS_ID] if after_comma else state
                ][word_class]
            counts[text_index, self.grammar.outcomes[state]] += 1
        counts[:, 0] = np.frexp(np.diff(words.offsets))[1]
        return counts

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        """Convert :meth:`count_patterns` output to the feature matrix for the background and pattern rates."""
        is_slight = np.array(["slight" in pattern for pattern in self.grammar.patterns])
        features = counts / (1 + is_slight * 2.0 ** counts[:, :1] / _LENGTH_NORM_WORDS)
        features[:, 0] = 1
        return features

    def _from_counts(
        self, text: Column, schema: str, convert: Callable[[np.ndarray], pa.Array]
    ) -> Column:
        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield convert(
                    np.vstack(
                        [
                            self.count_patterns(block)
                            for block in arrays.iter_column_blocks(texts)
                        ]
                    )
                )

        return arrow_udf(process_batches, schema)(text)

    def profiles(self, text: Column) -> Column:
        """Return the :meth:`count_patterns` row for each valid text, serialized as bytes."""
        return self._from_counts(
            text, "binary", lambda counts: pa.array([row.tobytes() for row in counts])
        )

    def score(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that a text is toxic, and the ``patterns`` that its clauses match.

        Each row is scored independently on its full text, so ids and duplicates have no effect. Null and empty
        texts get the background score, and empty input gives empty output. Existing ``score`` and ``patterns``
        columns are overwritten; all other columns pass through.
        """
        rates = np.array([self.background, *self.grammar.weights[1:]])
        names = pa.array(self.grammar.patterns)

        def score_counts(counts: np.ndarray) -> pa.Array:
            matched = counts[:, 1:] > 0
            patterns = arrays.lists(
                names.take(np.nonzero(matched)[1] + 1),
                arrays.sizes_to_offsets(matched.sum(axis=1)),
            )
            scores = -np.expm1(-self.evidence(counts) @ rates)
            return pa.StructArray.from_arrays([scores, patterns], ["score", "patterns"])

        prediction = self._from_counts(
            sanitize_text(text_col),
            "score double, patterns array<string>",
            score_counts,
        )
        return unwrap_rows(
            wrap_rows(docs_df, verdict=prediction),
            score=col("verdict.score"),
            patterns=col("verdict.patterns"),
        )


def _fit_rates(
    features: np.ndarray,
    toxic_counts: np.ndarray,
    doc_counts: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit rates by expectation maximisation, given the toxic and total document counts for each feature row."""
    rates = prior
    for _ in range(300):
        expected_counts = rates * (
            (toxic_counts / -np.expm1(-features @ rates)) @ features
        )
        rates = (expected_counts + _PRIOR_CLAUSES * prior) / (
            doc_counts @ features + _PRIOR_CLAUSES
        )
    return rates


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labels: int = 1_000_000,
    most_words: int = 200_000,
    min_precision: float = 0.75,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels_df`` labels by id as toxic (1) or non-toxic (0).

    ``max_labels`` limits the label sample, which is broadcast to avoid shuffling the text. Words whose toxic document
    rate reaches ``min_precision`` are added to the lexicon. The lexicon is shipped with each task, so learning more
    than ``most_words`` words raises an error.

    Null ids, null labels and labels with no matching document are ignored. Conflicting labels resolve to toxic. If
    there are no labels, the result is the untrained model.
    """
    doc_id = col(id_col).cast("long").alias("doc_id")
    model = ToxicityModel.untrained()
    doc_labels_df = (
        labels_df.groupBy(doc_id)
        .agg(F.max(col(label_col).cast("int") > 0).alias("toxic"))
        .dropna()
    )
    with text_workspace(docs_df.sparkSession):
        sample_df = broadcast(bounded_sample(doc_labels_df, max_labels, "doc_id"))
        labelled_df = stage(
            docs_df.select(doc_id, sanitize_text(text_col).alias("text")).join(
                sample_df, "doc_id"
            )
        )
        model = replace(
            model,
            lexicon=learn_insults(labelled_df, min_precision, most_words)
            | model.lexicon,
        )

        by_profile = labelled_df.select(
            model.profiles(col("text")).alias("profile"), "toxic"
        ).groupBy("profile")
        profile_counts = by_profile.agg(count_if("toxic"), count("*")).toArrow()

    profiles, toxic_counts, doc_counts = profile_counts.sort_by("profile").columns
    prior = np.array([model.background, *model.grammar.weights[1:]])
    features = model.evidence(
        arrays.flatten_bytes(profiles)[0].view(np.int32).reshape(-1, len(prior))
    )
    background, *weights = _fit_rates(
        features, toxic_counts.to_numpy(), doc_counts.to_numpy(), prior
    ).tolist()
    return replace(
        model,
        grammar=replace(model.grammar, weights=[0.0, *weights]),
        background=background,
    )
