"""Issues that a check of the caller's finds in product documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.rowmap import map_rows
from martkit.plans.products import documents


def document_issues(document: dict) -> Iterator[dict]:
    """Missing names, wrong check digits of 13-digit barcodes, and categories named twice."""
    if not (document["product_name"] or "").strip(" "):
        yield {"issue": "name missing", "value": None}
    barcode = document["_id"]
    if barcode and re.fullmatch("[0-9]{13}", barcode):
        digits = [int(d) for d in barcode]
        if (sum(digits[::2]) + 3 * sum(digits[1::2])) % 10:
            yield {"issue": "check digit", "value": barcode}
    entries = Counter(entry.strip(" ").lower() for entry in (document["categories"] or "").split(","))
    for entry, times in entries.items():
        if entry and times > 1:
            yield {"issue": "category repeated", "value": entry}


def product_quality_issues(spark: SparkSession, root: str,
                           check: Callable[[dict], Iterable[dict]] = document_issues) -> DataFrame:
    """One row (_id, issue, value) per record that ``check`` yields for a document."""
    def found(document: dict) -> Iterator[dict]:
        for record in check(document):
            yield {"_id": document["_id"], **record}

    return map_rows(documents(spark, root), found, "_id STRING, issue STRING, value STRING")
