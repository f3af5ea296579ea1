"""Column names and types of the raw and curated tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# The name given to an export's unnamed first column, which holds the row number.
INDEX = "__index_0"

# The header of each CSV export, in file order.
DONATION_HEADER = (
    INDEX,
    "donation_id",
    "amount",
    "is_offline",
    "is_anonymous",
    "created_at",
    "name",
    "profile_url",
    "verified",
    "currencycode",
    "fund_id",
    "checkout_id",
    "date_created",
)
FUNDRAISER_HEADER = (
    INDEX,
    "fund_id",
    "title",
    "tag",
    "description",
    "date_created",
    "organizer_name",
    "organizer_city",
    "N_donors",
    "progress",
    "goal",
    "url",
    "city",
    "state",
    "length",
)
EXPORT_HEADERS = {"donations": DONATION_HEADER, "fundraisers": FUNDRAISER_HEADER}

# Raw tables store the same columns under lower-case names.
RAW_DONATION_COLUMNS = tuple(name.lower() for name in DONATION_HEADER)
RAW_FUNDRAISER_COLUMNS = tuple(name.lower() for name in FUNDRAISER_HEADER)
RAW_COLUMNS = {"donations": RAW_DONATION_COLUMNS, "fundraisers": RAW_FUNDRAISER_COLUMNS}

# Columns of the dimension and text tables, excluding fund_id, in schema order.
DIMENSION_COLUMNS = (
    "date_created",
    "n_donors",
    "progress",
    "goal",
    "tag",
    "organizer_city",
    "city",
    "state",
)
TEXT_COLUMNS = ("title", "description", "length", "url", "organizer_name")
PAGE_COLUMNS = DIMENSION_COLUMNS + TEXT_COLUMNS

LINK_KEY = ("event_id", "fund_id")

# Source tables with one row per delivered file or ID list line.
EXPORT_FILE_SCHEMA = "file_name string, modified_time timestamp, content string"
LIST_FILE_SCHEMA = (
    "path string, delivery_id long, modified_time timestamp, content binary"
)
LIST_LINE_SCHEMA = "source_file string, line_no long, line string"

# A build's landed ID lists and the IDs parsed from them.
LANDED_LIST_SCHEMA = "source_file string, delivery_id long, modified_time timestamp, size_bytes long, content binary"
LISTED_ID_SCHEMA = "source_file string, line_no long, fund_id string"

FACT_SCHEMA = (
    "donation_id string, fund_id string, amount double, created_at timestamp, donation_date date, "
    "fundraiser_date_created date, is_offline boolean, is_anonymous boolean, verified boolean, "
    "currencycode string, profile_url string, name string, checkout_id string"
)
DIMENSION_SCHEMA = (
    "fund_id string, date_created date, n_donors long, progress double, goal double, "
    "tag string, organizer_city string, city string, state string"
)
TEXT_SCHEMA = (
    "fund_id string, title string, description string, length long, url string, "
    "organizer_name string"
)
BRIDGE_SCHEMA = (
    "event_id string, event_name string, fund_id string, source_files string"
)
CURATED_TABLES = {
    "fact_donations": FACT_SCHEMA,
    "dim_fundraisers": DIMENSION_SCHEMA,
    "fundraiser_text": TEXT_SCHEMA,
    "event_membership": BRIDGE_SCHEMA,
}

REPORT_SCHEMA = "check_name string, check_value long"


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a raw table schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])
