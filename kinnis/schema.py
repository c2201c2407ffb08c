"""Declared schemas and integrity rules of the marketplace tables.

One plain Python spec per table drives reading (declared, never inferred
schemas), validation jobs and loads.  Types follow the relational declaration:
unsigned ints become ``bigint`` (they do not fit ``int``), unsigned tinyints
become ``smallint`` (255 does not fit ``tinyint``) and ``datetime`` becomes the
zone-less ``timestamp_ntz``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

UINT_MAX = 4_294_967_295
PRICE_LIMIT = 10**12          # decimal(12,0): absolute value below 10^12
TINY_MAX = 255                # tinyint unsigned
TEXT_BYTES = 65_535           # a text column holds at most this many UTF-8 bytes

# Allowed values of the two enumerated listing columns.
STATUS_VALUES = ["active", "sold", "pending"]
PROPERTY_TYPE_VALUES = ["condo", "house", "apartment", "townhouse", "land"]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str                                    # primary key (surrogate id)
    required: tuple[str, ...]                   # declared NOT NULL
    char_limits: dict[str, int] = field(default_factory=dict)    # code points
    byte_limits: dict[str, int] = field(default_factory=dict)    # UTF-8 bytes
    uint_columns: tuple[str, ...] = ()          # 0 .. UINT_MAX
    tiny_columns: tuple[str, ...] = ()          # 0 .. 255
    price_columns: tuple[str, ...] = ()         # |x| < 10^12
    unique_keys: dict[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG, SHORT, INT, STR = T.LongType(), T.ShortType(), T.IntegerType(), T.StringType()
NTZ = T.TimestampNTZType()
PRICE = T.DecimalType(12, 0)

USERS = TableSpec(
    name="users",
    schema=_struct(("user_id", LONG), ("username", STR), ("email", STR),
                   ("password_hash", STR), ("phone_number", STR), ("created_at", NTZ)),
    key="user_id",
    required=("user_id", "username", "email", "password_hash", "created_at"),
    char_limits={"username": 50, "email": 100, "password_hash": 255, "phone_number": 20},
    uint_columns=("user_id",),
    unique_keys={"unique_username": ("username",), "unique_email": ("email",)},
)

PROPERTIES = TableSpec(
    name="properties",
    schema=_struct(("property_id", LONG), ("owner_id", LONG), ("address", STR), ("city", STR),
                   ("state", STR), ("zipcode", STR), ("price", PRICE), ("description", STR),
                   ("bedrooms", SHORT), ("bathrooms", SHORT), ("sqft", LONG),
                   ("listing_at", NTZ), ("status", STR), ("property_type", STR)),
    key="property_id",
    required=("property_id", "owner_id", "address", "city", "state", "price", "bedrooms",
              "bathrooms", "sqft", "listing_at", "status", "property_type"),
    char_limits={"address": 255, "city": 100, "state": 100, "zipcode": 20},
    byte_limits={"description": TEXT_BYTES},
    uint_columns=("property_id", "owner_id", "sqft"),
    tiny_columns=("bedrooms", "bathrooms"),
    price_columns=("price",),
    foreign_keys={"fk_prop_owner": ("owner_id", "users", "user_id")},
)

FAVORITES = TableSpec(
    name="favorites",
    schema=_struct(("favorite_id", LONG), ("user_id", LONG), ("property_id", LONG),
                   ("created_at", NTZ)),
    key="favorite_id",
    required=("favorite_id", "user_id", "property_id", "created_at"),
    uint_columns=("favorite_id", "user_id", "property_id"),
    unique_keys={"unique_favorite": ("user_id", "property_id")},
)

PROPERTY_IMAGES = TableSpec(
    name="property_images",
    schema=_struct(("img_id", LONG), ("property_id", LONG), ("img_url", STR),
                   ("img_order", LONG), ("alt_text", STR)),
    key="img_id",
    required=("img_id", "property_id", "img_url", "img_order"),
    char_limits={"img_url": 255, "alt_text": 255},
    uint_columns=("img_id", "property_id", "img_order"),
    unique_keys={"unique_property_image": ("property_id", "img_url"),
                 "unique_img_order_per_property": ("property_id", "img_order")},
    foreign_keys={"fk_img_property": ("property_id", "properties", "property_id")},
)

INQUIRIES = TableSpec(
    name="inquiries",
    schema=_struct(("inquiry_id", LONG), ("user_id", LONG), ("property_id", LONG),
                   ("agent_id", LONG), ("message", STR), ("phone_number", STR),
                   ("inquiry_at", NTZ)),
    key="inquiry_id",
    required=("inquiry_id", "user_id", "property_id", "inquiry_at"),
    char_limits={"phone_number": 20},
    byte_limits={"message": TEXT_BYTES},
    uint_columns=("inquiry_id", "user_id", "property_id", "agent_id"),
    foreign_keys={"fk_inq_user": ("user_id", "users", "user_id"),
                  "fk_inq_property": ("property_id", "properties", "property_id"),
                  "fk_inq_agent": ("agent_id", "users", "user_id")},
)

# Raw incoming batches.  ``seq`` is the arrival order; equal seq means an exact copy.
USER_SIGNUPS = TableSpec(
    name="user_signups",
    schema=_struct(("seq", LONG), ("username", STR), ("email", STR), ("password_hash", STR),
                   ("phone_number", STR), ("created_at", NTZ)),
    key="seq",
    required=("seq",),
    char_limits=USERS.char_limits,
)

LISTING_SUBMISSIONS = TableSpec(
    name="listing_submissions",
    schema=_struct(("seq", LONG), ("owner_id", LONG), ("address", STR), ("city", STR),
                   ("state", STR), ("zipcode", STR), ("price", T.DecimalType(14, 0)),
                   ("description", STR), ("bedrooms", INT), ("bathrooms", INT), ("sqft", LONG),
                   ("status", STR), ("property_type", STR)),
    key="seq",
    required=("seq",),
    char_limits=PROPERTIES.char_limits,
    byte_limits=PROPERTIES.byte_limits,
    uint_columns=("owner_id", "sqft"),
    tiny_columns=("bedrooms", "bathrooms"),
    price_columns=("price",),
)

IMAGE_UPLOADS = TableSpec(
    name="image_uploads",
    schema=_struct(("seq", LONG), ("property_id", LONG), ("img_url", STR), ("img_order", LONG),
                   ("alt_text", STR)),
    key="seq",
    required=("seq",),
    char_limits=PROPERTY_IMAGES.char_limits,
    uint_columns=("property_id", "img_order"),
)

FAVORITE_CLICKS = TableSpec(
    name="favorite_clicks",
    schema=_struct(("seq", LONG), ("user_id", LONG), ("property_id", LONG), ("clicked_at", NTZ)),
    key="seq",
    required=("seq", "user_id", "property_id", "clicked_at"),
    uint_columns=("user_id", "property_id"),
)

# Logs of what became of listings and inquiries.
ASKING_PRICES = TableSpec(
    name="asking_prices",
    schema=_struct(("change_id", LONG), ("property_id", LONG), ("price", PRICE), ("changed_at", NTZ)),
    key="change_id",
    required=("change_id", "property_id", "price", "changed_at"),
)

SOLD_LISTINGS = TableSpec(
    name="sold_listings",
    schema=_struct(("sale_id", LONG), ("property_id", LONG), ("sold_price", PRICE), ("sold_at", NTZ)),
    key="sale_id",
    required=("sale_id", "property_id", "sold_price", "sold_at"),
)

INQUIRY_REPLIES = TableSpec(
    name="inquiry_replies",
    schema=_struct(("reply_id", LONG), ("inquiry_id", LONG), ("replied_at", NTZ)),
    key="reply_id",
    required=("reply_id", "inquiry_id", "replied_at"),
)

STORED_TABLES = {s.name: s for s in (USERS, PROPERTIES, PROPERTY_IMAGES, FAVORITES, INQUIRIES)}
BATCH_TABLES = {s.name: s for s in (USER_SIGNUPS, LISTING_SUBMISSIONS, IMAGE_UPLOADS,
                                     FAVORITE_CLICKS)}
LOG_TABLES = {s.name: s for s in (ASKING_PRICES, SOLD_LISTINGS, INQUIRY_REPLIES)}
ALL_TABLES = {**STORED_TABLES, **BATCH_TABLES, **LOG_TABLES}

# Parents are loaded before children; truncation runs the other way round.
LOAD_ORDER = ["users", "properties", "property_images", "favorites", "inquiries"]
TRUNCATE_ORDER = ["inquiries", "favorites", "property_images", "properties", "users"]

# Declared column defaults, applied only to columns a batch omits altogether.
# ``None`` is the SQL NULL default; "now" is the load time.
LISTING_DEFAULTS = {"listing_at": "now", "status": "active", "zipcode": None, "description": None}
DEFAULTS = {
    "users": {"phone_number": None, "created_at": "now"},
    "properties": LISTING_DEFAULTS,
    "favorites": {"created_at": "now"},
    "property_images": {"img_order": 1, "alt_text": None},
    "inquiries": {"agent_id": None, "message": None, "phone_number": None, "inquiry_at": "now"},
}
