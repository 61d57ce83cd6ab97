"""Training settings and up-front validation of job inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.hashing import SEED, TRAIN_FRACTION
from textsieve.functions.labels import binarize_label, class_name
from textsieve.operators.classifier import SMOOTHING, SpamModel, train_classifier
from textsieve.operators.features import NUM_FEATURES, Featurizer
from textsieve.operators.sampling import train_test_split
from textsieve.runtime import CHECKPOINT_SETTING, is_local_mode
from textsieve.sources.folders import exists
from textsieve.sources.tables import table_path


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for labelling, the train/test split and model training.

    ``label_patterns`` overrides the default pattern for sources that it would mislabel. It maps a
    source name to a regular expression searched for in that source's labels to identify spam.
    """

    label_patterns: Mapping[str, str] = field(default_factory=dict)
    train_fraction: float = TRAIN_FRACTION
    seed: int = SEED
    num_features: int = NUM_FEATURES
    smoothing: float = SMOOTHING

    def relabel(self, df: DataFrame) -> DataFrame:
        """Map the raw ``label`` to "spam" or "ham" for each ``source`` with a pattern override."""
        label = F.col("label")
        for source, pattern in self.label_patterns.items():
            source_label = class_name(binarize_label(F.col("label"), pattern))
            label = F.when(F.col("source") == source, source_label).otherwise(label)
        return df.withColumn("label", label)

    def split(self, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
        return train_test_split(corpus, self.train_fraction, self.seed)

    def train(self, train_df: DataFrame) -> SpamModel:
        return train_classifier(train_df, Featurizer(self.num_features), self.smoothing)


class MissingSettingsError(ValueError):
    def __init__(self, names: Sequence[str]):
        super().__init__(f"Missing settings: {', '.join(names)}")
        self.names = tuple(names)


def require_settings(settings: Mapping[str, object]) -> None:
    """Raise a single error listing all settings that have no value."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise MissingSettingsError(missing)


def require_job_inputs(
    spark: SparkSession, data_dir: str | None, tables: Sequence[str]
) -> None:
    """Require a data directory, the given input tables and, on a cluster, a checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    paths = [table_path(data_dir, name) for name in tables] if data_dir else []
    require_settings(
        {
            "data_dir": data_dir,
            CHECKPOINT_SETTING: checkpoint_dir or is_local_mode(spark),
            **{f"input {path}": exists(spark, path) for path in paths},
        }
    )
