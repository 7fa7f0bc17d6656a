"""Independent DuckDB reference SQL for the wine feature matrix."""

from tabwright.plans.features_sql import standardise_sql, one_hot_encode_sql
from tabwright.plans.raw_files import WINE_COLUMN_TYPES

_NUMERIC_FEATURES = [
    name for name, dtype in WINE_COLUMN_TYPES.items() if dtype == "double"
]
_IS_RATED = "quality IS NOT NULL"

WINE_FEATURE_MATRIX = one_hot_encode_sql(
    "SELECT * FROM wine_samples",
    ", ".join(
        [
            "sample_id",
            *(
                f"{standardise_sql(name, _IS_RATED)} AS {name}"
                for name in _NUMERIC_FEATURES
            ),
        ]
    ),
    ["wine_type", "oak_aged"],
    _IS_RATED,
    first_slot=11,
)
