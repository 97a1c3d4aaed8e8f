"""Optional features that contribute to the score only when the config assigns them a weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rampwise.config import DEFAULT_CONFIG, DEFAULT_WEIGHTS, ScoringConfig
from rampwise.flights.features import is_tight_turn
from rampwise.functions.measures import clipped_ratio
from rampwise.operators.joins import Lookup
from rampwise.schema import AIRPORT_CODE, COUNTRY, DESTINATION, ORIGIN

EXTRA_FEATURES = ("basic_econ_ratio", "is_tight_turn", "is_international")
EXTENDED_WEIGHTS = DEFAULT_WEIGHTS | {"is_tight_turn": 0.10, "is_international": 0.10}


def with_extra_features(
    features: DataFrame, airports: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the basic economy passenger ratio and the tight-turn and international flags.

    A station listed under multiple countries uses the alphabetically first country code.
    `is_international` is null if either station has no country.
    """
    airports_by_code = airports.dropna(subset=AIRPORT_CODE).groupBy(AIRPORT_CODE)
    country_lookup = Lookup.of(
        airports_by_code.agg(F.min(COUNTRY).alias("country")), [AIRPORT_CODE]
    )
    enriched = country_lookup.attach(
        country_lookup.attach(features, "_from", ORIGIN), "_to", DESTINATION
    )
    feature_exprs = {
        "basic_econ_ratio": clipped_ratio("basic_economy_pax", "total_pax"),
        "is_tight_turn": is_tight_turn(config.tight_turn_margin_minutes),
        "is_international": expr("_from.country != _to.country"),
    }
    return enriched.withColumns(feature_exprs).drop("_from", "_to")
