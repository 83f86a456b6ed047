"""Column lists and types of the feeds, staging tables and star.

These mirror the warehouse's declared tables; keeping them in one place lets the staging
parser, the cleansing jobs and the audits agree on names, order and sizes.
"""

from __future__ import annotations

DECIMAL = "decimal(18,4)"
SUM_DECIMAL = "decimal(28,4)"
REPORT_DECIMAL = "decimal(38,4)"

# Columns that identify a feed line and its file load.
LINE_KEYS = ["file_name", "load_time", "row_num"]

# Daily production readings, in file order after row_num, with their staging types.
DAILY_FIELDS = [
    ("dateid_raw", "string"),
    ("stncode", "string"),
    ("pd", "bigint"),
    ("bc", DECIMAL),
    ("misc1", "string"),
    ("rv", "bigint"),
    ("rev", DECIMAL),
    ("tmp", DECIMAL),
    ("hmd", DECIMAL),
    ("vscr", DECIMAL),
    ("typ", "string"),
    ("notes", "string"),
]

# Sales lines, in file order after row_num.
SALES_FIELDS = [
    ("sale_num", "string"),
    ("datestamp_raw", "string"),
    ("edid", "string"),
    ("chnl", "string"),
    ("tqty", "bigint"),
    ("uprice", DECIMAL),
    ("curr", "string"),
    ("dscnt", DECIMAL),
    ("pd", "bigint"),
    ("bc", DECIMAL),
    ("vscr", DECIMAL),
    ("typ", "string"),
]

# Metadata lines: 22 named text fields in file order, then two overflow fields that fill
# when the address spilled over three fields.
META_NAMED = [
    "station_id", "station_name", "station_region", "station_mgr", "address_raw",
    "vendor_id", "vendor_name", "vendor_score",
    "vendor_services_0_type", "vendor_services_0_qual",
    "vendor_services_1_type", "vendor_services_1_qual",
    "publication_ed", "publication_title", "publication_cat", "publication_lang",
    "publication_author",
    "author_id", "author_first_name", "author_last_name", "author_country",
    "author_primary_genre",
]
META_OVERFLOW = ["field23", "field24"]
META_FIELDS = [(name, "string") for name in META_NAMED + META_OVERFLOW]

# Columns of cleaned metadata (realigned, without vendor services and the author label).
CLEAN_META_COLUMNS = [
    "station_id", "station_name", "station_region", "station_mgr", "address_raw",
    "vendor_id", "vendor_name", "vendor_score",
    "publication_ed", "publication_title", "publication_cat", "publication_lang",
    "author_id", "author_first_name", "author_last_name", "author_country",
    "author_primary_genre",
]

# Staging column sizes in characters, as the warehouse declares them.
STAGING_SIZES = {
    "daily_feed": [
        ("dateid_raw", 100), ("stncode", 50), ("misc1", 200), ("typ", 200), ("notes", 4000),
    ],
    "sales_feed": [
        ("sale_num", 50), ("datestamp_raw", 100), ("edid", 50), ("chnl", 50), ("curr", 10),
        ("typ", 200),
    ],
    "meta_feed": [
        ("station_id", 50), ("station_name", 400), ("station_region", 200),
        ("station_mgr", 100), ("address_raw", 1000), ("vendor_id", 50),
        ("vendor_name", 200), ("vendor_score", 50), ("publication_ed", 100),
        ("publication_title", 200), ("publication_cat", 200), ("publication_lang", 100),
        ("publication_author", 200), ("author_id", 50), ("author_first_name", 100),
        ("author_last_name", 100), ("author_country", 100), ("author_primary_genre", 250),
    ],
}

# Grain of the fact in natural keys, and in stored (surrogate) keys.
GRAIN = ["dt", "dc_id", "edid", "typ", "channel_code", "vendor_id"]
# The same grain by the ids of product and channel, which are shorter to move than their codes.
GRAIN_IDS = ["dt", "dc_id", "product_id", "channel_id", "vendor_id"]
FACT_KEYS = ["time_id", "dc_id", "product_id", "channel_id", "vendor_id"]
# Columns by which the stored fact is parted.
FACT_PARTS = ["year_no", "month_no"]

SUMMED = ["printrun", "binding_cost", "units_sold", "revenue", "returns_count"]
AVERAGED = ["unit_price", "discount", "temperature", "humidity", "vendor_score",
            "gross_margin_pct"]
# The fact's eleven measures in table order.
MEASURES = ["printrun", "binding_cost", "units_sold", "unit_price", "discount", "revenue",
            "returns_count", "temperature", "humidity", "vendor_score", "gross_margin_pct"]

# Columns of a conformed feed row, ready for the roll-up.
CONFORMED = [
    ("file_name", "string"), ("row_num", "bigint"), ("dt", "date"), ("dc_id", "string"),
    ("edid", "string"), ("typ", "string"), ("channel_code", "string"),
    ("vendor_id", "string"), ("printrun", "bigint"), ("binding_cost", DECIMAL),
    ("units_sold", DECIMAL), ("unit_price", DECIMAL), ("discount", DECIMAL),
    ("revenue", DECIMAL), ("returns_count", "bigint"), ("temperature", DECIMAL),
    ("humidity", DECIMAL), ("vendor_score", DECIMAL), ("gross_margin_pct", "double"),
]

# Seeded members that stand for "not known".
UNKNOWN = "unknown"
UNKNOWN_DC = {"dc_id": UNKNOWN, "name": "Unknown DC", "region": "Unknown", "mgr": "Unknown"}
UNKNOWN_VENDOR = {"vendor_id": UNKNOWN, "vendor_name": "Unknown Vendor", "vendor_score": 5}
UNKNOWN_CHANNEL = {"channel_code": UNKNOWN, "channel_name": "Unknown"}

STAR_TABLES = ["dim_time", "dim_dc", "dim_author", "dim_product", "dim_vendor",
               "dim_channel", "fact_production_sales"]
