"""DuckDB SQL for standardisation and one-hot encoding, shared by all three workflows' reference queries."""

from collections.abc import Sequence


def standardise_sql(name: str, training_filter: str) -> str:
    """Build SQL that standardises a column using its finite values in rows matching ``training_filter``."""
    value = f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    window = f"(CASE WHEN {training_filter} THEN {value} END) OVER ()"
    return f"({value} - avg{window}) / CASE WHEN min{window} = max{window} THEN 1 ELSE stddev_pop{window} END"


def one_hot_encode_sql(
    query: str,
    columns: str,
    categorical: Sequence[str],
    training_filter: str,
    first_slot: int,
) -> str:
    """Build SQL that selects ``columns`` from ``query``, each categorical column's slot and the vector width."""
    vocabulary_sql = " UNION ".join(
        f"SELECT {position} AS position, {name}::VARCHAR AS category FROM source WHERE {training_filter}"
        for position, name in enumerate(categorical)
    )
    joins = " ".join(
        f"LEFT JOIN (SELECT * FROM slots WHERE position = {position}) s{position}"
        f" ON s{position}.category IS NOT DISTINCT FROM source.{name}::VARCHAR"
        for position, name in enumerate(categorical)
    )
    return f"""
WITH source AS MATERIALIZED ({query}),
slots AS (
    SELECT *, (row_number() OVER (ORDER BY position, category NULLS LAST) + {first_slot} - 1)::INTEGER AS slot
    FROM ({vocabulary_sql}))
SELECT {columns}, {", ".join(f"s{position}.slot AS {name}_slot" for position, name in enumerate(categorical))},
       (SELECT count(*) + {first_slot} FROM slots)::INTEGER AS width
FROM source {joins}"""
