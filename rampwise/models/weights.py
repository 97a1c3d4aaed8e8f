"""Score weights learned from observed delays."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rampwise.flights.scoring import rank_column, with_feature_ranks
from rampwise.operators.ordered import measure_groups
from rampwise.operators.regression import non_negative_least_squares
from rampwise.schema import DAY, DEPARTURE_DELAY, WORKLOAD_FEATURES
from rampwise.sources.scratch import materialize


@dataclass(frozen=True)
class FittedWeights:
    """Fitted coefficients and sample size. `coefs` is empty if there were too few flights."""

    coefs: Mapping[str, float]
    flights: int

    @property
    def weights(self) -> dict[str, float]:
        """The coefficients normalized to sum to 1, or an empty dict if none is positive."""
        total = sum(self.coefs.values())
        return (
            {name: coef / total for name, coef in self.coefs.items()} if total else {}
        )


def fit_weights(
    flights: DataFrame,
    features: Sequence[str] = WORKLOAD_FEATURES,
    min_flights: int = 20,
) -> FittedWeights:
    """Regress daily delay ranks on daily feature ranks using non-negative least squares."""
    ranked_columns = [*features, DEPARTURE_DELAY]
    dated_flights = materialize(
        flights.filter(col(DAY).isNotNull()).select(DAY, *ranked_columns)
    )
    ranked = with_feature_ranks(
        dated_flights, measure_groups(dated_flights, [DAY]), ranked_columns
    )
    coefs, num_flights = non_negative_least_squares(
        ranked.dropna(subset=DEPARTURE_DELAY),
        [rank_column(name) for name in features],
        rank_column(DEPARTURE_DELAY),
    )
    return FittedWeights(
        dict(zip(features, coefs)) if num_flights >= min_flights else {}, num_flights
    )
