"""Code-to-label mappings and missing-value handling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Meter vendor and payment type names, keyed by their codes in the source data.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Strings that spreadsheets and DataFrame libraries write for missing values. Case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def decode_label(code: Column, labels: Mapping[int, str], default: Column) -> Column:
    """Map a code to its label, falling back to `default` for unmapped codes."""
    label = default
    for value, text in reversed(list(labels.items())):
        label = F.when(code == value, text).otherwise(label)
    return label


def vendor_name(vendor_id: Column) -> Column:
    return decode_label(
        vendor_id,
        VENDOR_NAMES,
        F.concat(F.lit("Unknown vendor "), vendor_id.cast("string")),
    )


def payment_type_name(payment_type_id: Column) -> Column:
    return decode_label(payment_type_id, PAYMENT_TYPE_NAMES, F.lit("Other"))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def fill_unknown(text: Column) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))
