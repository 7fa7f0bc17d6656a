"""Synthetic edge-case rows for the tests, many of them intentionally malformed."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INF, NAN = float("inf"), float("nan")

PATIENT = {
    "age": 71.0,
    "anaemia": 1,
    "creatinine_phosphokinase": 310,
    "diabetes": 0,
    "ejection_fraction": 24,
    "high_blood_pressure": 1,
    "platelets": 201000.0,
    "serum_creatinine": 2.1,
    "serum_sodium": 131,
    "sex": 1,
    "smoking": 0,
    "followup_days": 9,
}
SALE = {
    "gender": "Female",
    "city": "Nowhere",
    "customer_segment": "Loyal",
    "product_id": "P10007",
    "original_price": 150.0,
    "discount_pct": 10.0,
    "final_price": 135.0,
    "quantity": 1,
    "purchase_amount": 135.0,
    "purchase_hour": 20,
    "is_weekend": 0,
    "is_black_friday": 1,
    "purchase_month": 11,
    "purchase_day": 28,
    "purchase_dayofweek": 4,
}

_MONTH_END_TIMESTAMP = datetime(2025, 10, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
_CLINICAL_ROW_SUFFIX = "1,310,0,24,1,201000,2.1,131,1,0,9,1"
_WINE_HEADER = (
    "fixed_acidity,volatile_acidity,citric_acid,residual_sugar,chlorides,free_sulfur_dioxide,"
    "total_sulfur_dioxide,density,ph,sulphates,alcohol,wine_type,oak_aged,quality"
)


def _build_payload_overrides(
    valid_payload: dict, numeric_field: str, categorical_field: str
) -> list[dict]:
    text = json.dumps(valid_payload)
    overrides = [
        {numeric_field: value} for value in (None, True, "7", [7], {"a": 7}, 10**40)
    ]
    overrides += [
        {categorical_field: value} for value in (1.0, 0.5, "1", False, None, 'a "b"\né')
    ]
    malformed = [
        f"{text} x",
        f"{text}{text}",
        f"{text},1",
        f"{text}]",
        f"[{text}]",
        text.replace('"', "'"),
        "7",
        '"a"',
    ]
    payloads = [
        f" {text}\n",
        json.dumps({"inner": valid_payload}),
        *malformed,
        *(json.dumps(valid_payload | override) for override in overrides),
    ]
    return [
        {"payload": payload, "sent_at": _MONTH_END_TIMESTAMP} for payload in payloads
    ]


# Each entry produces a copy of the table's first row with a new ID and the given column overrides.
ROW_OVERRIDES = {
    "clinical_records": [
        {"age": INF},
        {"platelets": -INF, "smoking": 2},
        {"serum_creatinine": NAN},
        {"anaemia": None, "sex": 7},
        {"death_event": 10},
        {"death_event": 9},
        *[{**PATIENT, "death_event": 1}] * 9,
    ],
    "wine_samples": [
        {"ph": INF, "quality": 5},
        {"quality": 11},
        {"wine_type": "", "oak_aged": None, "quality": 6},
        {"wine_type": "only unrated", "quality": None},
    ],
    "retail_transactions": [
        *(
            {"purchase_date": date}
            for date in (
                "2024-02-29",
                "2023-02-29",
                "0000-01-01",
                "1582-10-10",
                "2025-11-28\n",
            )
        ),
        {"purchase_date": "٢٠٢٥-11-28", "original_price": INF, "final_price": NAN},
        *({"city": city} for city in ("", "\U0001f3e0", "～", "it's ${x} \\", None)),
        {"product_id": "", "gender": None},
        {
            "product_id": "only unlabelled",
            "product_category": None,
            "payment_method": None,
            "age_group": None,
        },
        {"payment_method": "Barter's `own`"},
    ],
    "patient_requests": _build_payload_overrides(PATIENT, "age", "sex"),
    "sale_requests": _build_payload_overrides(SALE, "is_weekend", "city"),
    "csv_lines": [
        *(
            {"file_id": 1, "line_text": f"{age},{_CLINICAL_ROW_SUFFIX}"}
            for age in ("7.", ".5", "1e999", " 7", "7d", '"NA"')
        ),
        *(
            {"file_id": 1, "line_text": f"70,{flag}"}
            for flag in ("+1", "1.0", "2147483648", '"1"')
        ),
        *(
            {"file_id": 4, "line_text": line}
            for line in (" ", _WINE_HEADER, _WINE_HEADER, "," * 13, "," * 14)
        ),
        {"file_id": 10, "line_text": '"","""",x,"a,""b"",c", padded '},
    ],
    "risk_score_log": [
        *(
            {"score": score, "actual": 1}
            for score in (0.35, 0.5, 0.65, 0.0, 1.0, INF, NAN)
        ),
        {
            "model_name": "late",
            "logged_at": _MONTH_END_TIMESTAMP,
            "actual": 0,
            "score": 0.2,
        },
    ],
    "wine_trial_log": [
        {
            "family": "untuned",
            "candidate_no": 0,
            "fold_no": 0,
            "actual": 5,
            "predicted": 12,
        },
        {
            "family": "untested",
            "candidate_no": 1,
            "fold_no": 1,
            "actual": 10,
            "predicted": 10,
        },
        {"family": "ungraded", "actual": None, "predicted": 13},
    ],
}
UNCHANGED_TABLES = ("csv_files", "saved_features", "saved_forest", "saved_weights")


def write_tables(source_dir: Path, output_dir: Path) -> None:
    for name in (*ROW_OVERRIDES, *UNCHANGED_TABLES):
        table = pq.read_table(source_dir / f"{name}.parquet")
        first_row, key_col = table.slice(0, 1).to_pylist()[0], table.column_names[0]
        extra_rows = [
            first_row | override | {key_col: 10**12 + i}
            for i, override in enumerate(ROW_OVERRIDES.get(name, ()))
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
