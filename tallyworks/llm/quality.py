"""A document quality classifier fitted with co-training (Blum and Mitchell, 1998).

One logistic model uses a document's content and another its page metadata. Both are initially fitted on a sample of
the labelled documents. In each round, each model pseudo-labels the unlabelled documents it is confident about, and the
other is refitted on those labels. Training uses the entire unlabelled corpus, as tasks return only fixed-size partial
sums. Finally, each view is calibrated on held-out labels, and the calibrated views are combined into one score.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from tallyworks.llm import arrays, logistic
from tallyworks.llm.frames import bounded_sample, text_workspace, unwrap_rows, wrap_rows
from tallyworks.llm.quality_features import (
    extract_content_features,
    extract_metadata_features,
)
from tallyworks.operators.joins import salted_join
from tallyworks.scratch import stage

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")
SCORE_COLUMNS = ("score", *[f"{view}_score" for view in VIEWS])

_SCORES_SCHEMA = ", ".join(f"{name} double" for name in SCORE_COLUMNS)
_L2_PENALTY = 1.0
# Regularizes calibration towards the identity mapping, which matters when the held-out set is small.
_CALIBRATION_L2_PENALTY = 4.0
# A refitted view is rejected if its mean held-out loss exceeds the initial loss by more than this.
_LOSS_TOLERANCE = 0.002
_PARTIAL_SUM_PARTITIONS = 16


@dataclass(frozen=True)
class CoTrainingConfig:
    """Metadata columns and hyperparameters for co-training."""

    categories: Sequence[str] = ("source", "lang")
    numbers: Sequence[str] = ("n_chars",)
    most_labelled: int = 40_000
    """Maximum number of labelled documents to sample. A quarter of the sample is held out for calibration."""
    rounds: int = 3
    steps: int = 2
    """Newton steps per round. Each takes two passes over the features of the unlabelled documents."""
    confidence: float = 0.9
    """Minimum calibrated class probability for one view to pseudo-label a document for the other."""
    pseudo_weight: float = 1.0
    """Cap on the total pseudo-label weight, as a multiple of the true labels' weight, regardless of corpus size."""

    def inputs(self, text_col: str) -> dict[str, Column]:
        """Return the input column expressions for feature extraction."""
        categories = [xxhash64(lit(name), name) for name in self.categories]
        numbers = [
            coalesce(col(name).cast("double"), lit(0.0)) for name in self.numbers
        ]
        return {
            "text": col(text_col),
            "categories": array(*categories).cast("array<long>"),
            "numbers": array(*numbers).cast("array<double>"),
        }


@dataclass(frozen=True)
class View:
    """One view's model weights, calibration slope and intercept, and mean held-out loss."""

    weights: np.ndarray
    calibration: np.ndarray
    held_out_loss: float

    @classmethod
    def calibrated(
        cls, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> "View":
        """Create a view calibrated with Platt scaling on held-out rows."""
        raw_logits = logistic.predict_logits(features, weights)[:, None]
        calibration = logistic.fit(
            raw_logits, labels, np.array([1.0, 0.0]), _CALIBRATION_L2_PENALTY
        )
        return cls(
            weights,
            calibration,
            logistic.losses(raw_logits, labels, calibration[:, None])[0]
            / max(1, len(labels)),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of good quality."""
        return logistic.predict_logits(
            logistic.predict_logits(features, self.weights)[:, None], self.calibration
        )


def _extract_features(block: pa.RecordBatch) -> list[np.ndarray]:
    return [
        extract_content_features(block["text"]),
        extract_metadata_features(block["text"], block["categories"], block["numbers"]),
    ]


def _decode_features(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        arrays.flatten_bytes(rows[view])[0].view(np.float16).reshape(len(rows), -1)
        for view in VIEWS
    ]


def _predict_view_logits(
    views: Sequence[View], features: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [view.logits(view_features) for view, view_features in zip(views, features)]
    )


@dataclass(frozen=True)
class QualityModel:
    """The two fitted views and the weights that combine them. Both are unset if there were no labelled documents."""

    training: CoTrainingConfig
    views: Sequence[View] = ()
    combination: np.ndarray | None = None

    def logits(
        self,
        rows: pa.RecordBatch,
        feature_fn: Callable[[pa.RecordBatch], list[np.ndarray]],
    ) -> np.ndarray:
        """Return the log odds for each of ``SCORE_COLUMNS``, using ``feature_fn`` to get the features of ``rows``."""
        if not self.views:
            return np.zeros((len(rows), len(SCORE_COLUMNS)))
        view_logits = _predict_view_logits(self.views, feature_fn(rows))
        return np.column_stack(
            [logistic.predict_logits(view_logits, self.combination), view_logits]
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of good quality, and the per-view ``content_score`` and ``metadata_score``.

        Each row is scored independently on its full text, so ids and duplicates have no effect. Null text is treated
        as empty, a null category as its own category, and a null number as 0. A model fitted without labels scores
        every row 0.5. Existing columns with the three output names are overwritten; all others pass through.
        """

        def score_batch(inputs: pa.Array) -> pa.Array:
            blocks = arrays.iter_text_blocks([pa.RecordBatch.from_struct_array(inputs)])
            logits = np.vstack(
                [self.logits(block, _extract_features) for block in blocks]
            )
            return pa.StructArray.from_arrays(
                list(logistic.sigmoid(logits).T), SCORE_COLUMNS
            )

        score_udf = arrow_udf(score_batch, _SCORES_SCHEMA)
        input_cols = [
            column.alias(name)
            for name, column in self.training.inputs(text_col).items()
        ]
        return unwrap_rows(
            wrap_rows(docs, scores=score_udf(struct(*input_cols))),
            **{name: col("scores")[name] for name in SCORE_COLUMNS},
        )

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, leaving their columns unchanged."""
        required_cols = {text_col, *self.training.categories, *self.training.numbers}
        wrapped = wrap_rows(docs, **{name: col(name) for name in required_cols})
        return unwrap_rows(
            self.score(wrapped, text_col).filter(col("score") >= min_score)
        )


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches):
        row_offsets = np.arange(len(block) + 1)
        encoded = [
            arrays.to_binary_array(view.ravel(), row_offsets * view.shape[1]).cast(
                pa.binary()
            )
            for view in _extract_features(block)
        ]
        yield pa.record_batch([block["doc_id"], *encoded], ["doc_id", *VIEWS])


def _sum_to_row(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the sum of ``vectors`` as a single row, or nothing if the input is empty."""
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total.tobytes()]})


def _decode_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(row.as_buffer()) for batch in batches for row in batch["sums"]
    )


def _tree_sum(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches by tree aggregation: per partition, in a few reducers, then on the driver."""
    partial_sums = df.mapInArrow(
        lambda batches: _sum_to_row(map(batch_fn, batches)), "sums binary"
    )
    partial_sums = partial_sums.repartition(_PARTIAL_SUM_PARTITIONS).mapInArrow(
        lambda batches: _sum_to_row(_decode_partial_sums(batches)), "sums binary"
    )
    return sum(
        _decode_partial_sums(partial_sums.toArrow().to_batches()), np.zeros(size)
    )


@dataclass(frozen=True)
class _Examples:
    """In-memory labelled examples, with one feature matrix per view."""

    features: Sequence[np.ndarray]
    labels: np.ndarray

    def take(self, mask: np.ndarray) -> "_Examples":
        return _Examples(
            [view_features[mask] for view_features in self.features], self.labels[mask]
        )


def _refit_with_pseudo_labels(
    teachers: Sequence[View],
    train_set: _Examples,
    unlabelled: DataFrame,
    training: CoTrainingConfig,
) -> list[np.ndarray]:
    """Refit each view on the true labels plus the other view's confident pseudo-labels for ``unlabelled``."""

    def aggregate_stats(
        stat_fn: Callable[..., np.ndarray], models: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield per-view weighted sums of ``stat_fn(features, labels, model)`` over true and pseudo-labels, in one pass."""

        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            features, stats = _decode_features(batch), []
            probs = logistic.sigmoid(_predict_view_logits(teachers, features))
            for view_features, model, teacher_probs in zip(
                features, models, probs.T[::-1]
            ):
                is_confident = (
                    np.maximum(teacher_probs, 1 - teacher_probs) >= training.confidence
                )
                stats += [
                    [is_confident.sum()],
                    stat_fn(
                        view_features[is_confident],
                        teacher_probs[is_confident].round(),
                        model,
                    ).ravel(),
                ]
            return np.concatenate(stats)

        labelled_sums = [
            stat_fn(view_features, train_set.labels, model)
            for view_features, model in zip(train_set.features, models)
        ]
        sizes = [1 + sums.size for sums in labelled_sums]
        for sums, pseudo_sums in zip(
            labelled_sums,
            np.split(_tree_sum(unlabelled, compute_batch_stats, sum(sizes)), sizes[:1]),
        ):
            sample_weight = min(
                1,
                training.pseudo_weight * len(train_set.labels) / max(pseudo_sums[0], 1),
            )
            yield sums + sample_weight * pseudo_sums[1:].reshape(sums.shape)

    weights = [teacher.weights for teacher in teachers]
    for _ in range(training.steps):
        derivatives = aggregate_stats(logistic.derivatives, weights)
        candidates = [
            logistic.line_search_candidates(view_weights, sums, 0, _L2_PENALTY)
            for view_weights, sums in zip(weights, derivatives)
        ]
        weights = [
            logistic.select_best_candidate(*evaluated, 0, _L2_PENALTY)
            for evaluated in zip(
                candidates, aggregate_stats(logistic.losses, candidates)
            )
        ]
    return weights


def _co_train(
    labelled: pa.Table, unlabelled: DataFrame, training: CoTrainingConfig
) -> QualityModel:
    labels = labelled["label"].to_numpy()
    is_held_out = np.arange(len(labelled)) % 4 == 3
    train_set, held_out_set = map(
        _Examples(_decode_features(labelled), labels).take, (~is_held_out, is_held_out)
    )

    initial_weights = [
        logistic.fit(
            features, train_set.labels, np.zeros(features.shape[1] + 1), _L2_PENALTY
        )
        for features in train_set.features
    ]
    views = [
        View.calibrated(view_weights, features, held_out_set.labels)
        for view_weights, features in zip(initial_weights, held_out_set.features)
    ]
    max_losses = [view.held_out_loss + _LOSS_TOLERANCE for view in views]
    for _ in range(training.rounds):
        for view_idx, weights in enumerate(
            _refit_with_pseudo_labels(tuple(views), train_set, unlabelled, training)
        ):
            student = View.calibrated(
                weights, held_out_set.features[view_idx], held_out_set.labels
            )
            log.info(
                "The %s view has a held-out loss of %.4f after its lesson",
                VIEWS[view_idx],
                student.held_out_loss,
            )
            if student.held_out_loss <= max_losses[view_idx]:
                views[view_idx] = student

    # Start from the naive Bayes combination, which assumes independent views, then refine it on held-out labels.
    prior_log_odds = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    naive_bayes_weights = np.array([1.0, 1.0, -prior_log_odds])
    combination = logistic.fit(
        _predict_view_logits(views, held_out_set.features),
        held_out_set.labels,
        naive_bayes_weights,
        _CALIBRATION_L2_PENALTY,
    )
    return QualityModel(training, views, combination)


def _stage_features(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    training: CoTrainingConfig,
) -> DataFrame:
    """Stage each row's ``doc_id``, the features of both views, and its ``label`` (null if unlabelled)."""
    doc_id = col(id_col).cast("long").alias("doc_id")
    inputs = docs.select(
        doc_id,
        *[column.alias(name) for name, column in training.inputs(text_col).items()],
    )
    features = inputs.mapInArrow(
        _featurize, "doc_id long, content binary, metadata binary"
    )
    mean_labels = labels.groupBy(doc_id).agg(
        avg((col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
    return stage(salted_join(features, mean_labels, ["doc_id"], "left"))


def _fit(rows: DataFrame, training: CoTrainingConfig) -> QualityModel:
    labelled = bounded_sample(
        rows.filter("label IS NOT NULL"), training.most_labelled, "doc_id"
    ).toArrow()
    if not len(labelled):
        return QualityModel(training)
    return _co_train(labelled, rows.filter("label IS NULL").select(*VIEWS), training)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train a quality model on ``docs``, given ``labels`` of good (1) or bad (0) for a subset of their ids.

    Documents with a null id or label are treated as unlabelled, conflicting labels are averaged, and labels with no
    matching document are ignored. Either table may be empty.
    """
    with text_workspace(docs.sparkSession):
        return _fit(
            _stage_features(docs, labels, id_col, text_col, label_col, training),
            training,
        )


def score_corpus(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Fit a model as in :func:`fit_quality_model` and return each row's ``doc_id`` with its scores.

    Scoring reuses the features staged for training, so each text is read once. Null, empty, long and duplicate
    rows are handled as in :meth:`QualityModel.score`. Other columns are ignored, and an empty input produces an
    empty result.
    """
    with text_workspace(docs.sparkSession) as stage_result:
        features = _stage_features(docs, labels, id_col, text_col, label_col, training)
        model = _fit(features, training)

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probs = logistic.sigmoid(model.logits(batch, _decode_features))
                yield pa.record_batch(
                    [batch["doc_id"], *probs.T], ["doc_id", *SCORE_COLUMNS]
                )

        return stage_result(
            features.select("doc_id", *VIEWS).mapInArrow(
                score_partition, f"doc_id long, {_SCORES_SCHEMA}"
            )
        )
