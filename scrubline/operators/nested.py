"""JSON documents: well-formedness, parsing, flattening and serialising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared schema of one order document.
ORDER_DOC_SCHEMA = (
    "contact array<bigint>, customer_id string, order_id string, "
    "order_line_items array<struct<amount double, item_id string, qty bigint>>"
)


#: White space that JSON allows between values.
JSON_SPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(c: Column | str) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed); never NULL.

    Spark's JSON functions stop reading after the first value. So the text is parsed as one field of an
    object whose other field, a number that the text can't foresee, comes after it: that field is only
    found where nothing but the one value stands between. A repeated field name is no error.
    """
    text = _col(c)
    mark = F.xxhash64(text)
    around = F.concat(F.lit('{"text":'), text, F.lit(',"mark":'), mark.cast("string"), F.lit("}"))
    found = F.from_json(around, "mark bigint", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})["mark"]
    return F.coalesce((found == mark) & F.ltrim(text, F.lit(JSON_SPACE)).startswith("{"), F.lit(False))


def parse_json(c: Column | str, schema: str = ORDER_DOC_SCHEMA) -> Column:
    """Parse text into a struct bound by field name; unknown fields are ignored.

    Malformed or empty text gives a struct of NULL fields (or NULL).
    """
    return F.from_json(_col(c), schema)


def flatten_order_docs(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per line item x contact of each parsed order document.

    A document whose item or contact array is NULL or empty gives no row.
    Explodes run inside one stage, so nothing shuffles.
    """
    items = docs.select(
        F.col(f"{doc_col}.customer_id").alias("customer_id"),
        F.col(f"{doc_col}.order_id").alias("order_id"),
        F.col(f"{doc_col}.contact").alias("contact"),
        F.explode(f"{doc_col}.order_line_items").alias("item"),
    )
    return items.select(
        "customer_id",
        "order_id",
        F.col("item.amount").alias("amount"),
        F.col("item.item_id").alias("item_id"),
        F.col("item.qty").alias("qty"),
        F.explode("contact").alias("contact_expanded"),
    )


def to_json_doc(df: DataFrame, cols: list[str] | None = None, out: str = "doc") -> Column:
    """One JSON object per row whose keys are the column names; NULL fields are left out."""
    cols = cols or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"dateFormat": "yyyy-MM-dd"}).alias(out)
