"""Scoring configuration and its JSON serialization."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields

from pyspark.sql import SparkSession

from rampwise.sources.files import Location

# Terms are summed in this order. The default pipeline does not derive basic_econ_ratio, so it
# only contributes when the flight feed provides that column.
DEFAULT_WEIGHTS = {
    "neg_slack_minutes": 0.25,
    "transfer_bag_ratio": 0.25,
    "special_needs_ratio": 0.20,
    "pax_load_factor": 0.20,
    "basic_econ_ratio": 0.10,
}


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring settings. Field names match the keys of the JSON config file."""

    difficulty_weights: Mapping[str, float] = field(
        default_factory=DEFAULT_WEIGHTS.copy
    )
    classification_quantiles: tuple[float, float] = (0.25, 0.75)
    late_departure_threshold_minutes: float = 0
    tight_turn_margin_minutes: float = 10
    # Spark datetime patterns, for extracts whose dates and times are not ISO 8601.
    time_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        low, high = self.classification_quantiles
        if not 0 <= low <= high <= 1:
            raise ValueError(
                f"classification_quantiles must rise within 0..1, not {low}, {high}"
            )
        object.__setattr__(self, "classification_quantiles", (low, high))
        object.__setattr__(self, "time_formats", tuple(self.time_formats))

    @classmethod
    def from_json(cls, text: str) -> "ScoringConfig":
        """Parse a JSON config, using defaults for missing keys and ignoring other tools' keys."""
        field_names = {config_field.name for config_field in fields(cls)}
        return cls(
            **{
                key: value
                for key, value in json.loads(text).items()
                if key in field_names
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoringConfig":
        return cls.from_json(Location(spark, path).read_text())

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)


DEFAULT_CONFIG = ScoringConfig()
