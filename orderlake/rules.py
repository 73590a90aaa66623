"""Business rules for cleaning order rows, defined as data so teams can extend them without changing job code."""

from collections.abc import Mapping
from dataclasses import dataclass

from orderlake.schemas import TEXT_COLUMNS

# Per-column mappings from spelling variant to canonical value. Variants are matched after trimming and title-casing.
CANONICAL_SPELLINGS = {
    "supplier_name": {
        "Abc Pvt Ltd": "ABC Pvt Ltd",
        "Abc Private Limited": "ABC Pvt Ltd",
        "Abc Pvt. Ltd.": "ABC Pvt Ltd",
    },
    "warehouse_city": {
        "Mumbai Wh": "Mumbai",
        "Mumbai Warehouse": "Mumbai",
        "Pune Wh": "Pune",
        "Pune Warehouse": "Pune",
        "Delhi Warehouse": "Delhi",
    },
    "transport_mode": {
        "Road Transport": "Road",
        "Truck": "Road",
        "By Road": "Road",
    },
}

# Defaults used to fill missing values.
DEFAULTS = {
    "shipping_cost": 0,
    "carrier": "Unknown",
    "remarks": "No Remarks",
    "inspection_status": "Pending",
}

# Accepted input date formats, most common first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")

# Status of goods that failed inspection.
REJECTED = "Rejected"


@dataclass(frozen=True)
class Rulebook:
    """Configurable business rules for cleaning and flagging order rows.

    ``mismatch_status`` is the inspection status that is flagged as a mismatch when the defect count is zero.
    """

    spellings: Mapping[str, Mapping[str, str]]
    defaults: Mapping[str, str | int]
    date_layouts: tuple[str, ...] = DATE_FORMATS
    mismatch_status: str = REJECTED


STANDARD_RULES = Rulebook(CANONICAL_SPELLINGS, DEFAULTS)

# Reproduces legacy Silver output for migration validation: missing text became the string "Nan",
# supplier names were never canonicalized, and the defect mismatch check matched a rarely used status.
LEGACY_RULES = Rulebook(
    spellings={
        column: mapping
        for column, mapping in CANONICAL_SPELLINGS.items()
        if column != "supplier_name"
    },
    defaults={**DEFAULTS, **dict.fromkeys(TEXT_COLUMNS, "Nan")},
    mismatch_status="Rejection",
)
