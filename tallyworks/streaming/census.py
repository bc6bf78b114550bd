"""A naive Bayes model trained incrementally on streaming census records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.operators.bayes import class_counts, build_model_from_counts
from tallyworks.plans.census.study import FEATURES, LABEL, with_hours_segment
from tallyworks.streaming.runner import StreamJob, create_publish_job


def live_bayes_model(
    records: DataFrame,
    folder: str,
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
) -> StreamJob:
    """Publish priors and likelihoods to ``<folder>/rows`` after each micro-batch. Only counts are kept in state."""
    counts = class_counts(with_hours_segment(records), label, features)
    schema = f"{counts.schema.toDDL()}, probability double"
    return create_publish_job(
        counts,
        "complete",
        lambda batch_df, _: build_model_from_counts(batch_df),
        schema,
        folder,
    )
