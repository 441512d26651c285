"""Declared schemas of the eleven store tables.

Ids are 64-bit integers, money is decimal(12,2), quantities are 32-bit integers and timestamps
carry no zone.  Employee dates arrive as day-first text and are typed by
``cadenza.plans.loading.load_typed_employee``.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
TEXT = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEE = _struct(
    ("employee_id", ID), ("last_name", TEXT), ("first_name", TEXT), ("title", TEXT),
    ("reports_to", ID), ("levels", TEXT), ("birthdate", TEXT), ("hire_date", TEXT),
    ("address", TEXT), ("city", TEXT), ("state", TEXT), ("country", TEXT),
    ("postal_code", TEXT), ("phone", TEXT), ("fax", TEXT), ("email", TEXT),
)
GENRE = _struct(("genre_id", ID), ("name", TEXT))
MEDIA_TYPE = _struct(("media_type_id", ID), ("name", TEXT))
ARTIST = _struct(("artist_id", ID), ("name", TEXT))
ALBUM = _struct(("album_id", ID), ("title", TEXT), ("artist_id", ID))
TRACK = _struct(
    ("track_id", ID), ("name", TEXT), ("album_id", ID), ("media_type_id", ID),
    ("genre_id", ID), ("composer", TEXT), ("milliseconds", T.LongType()),
    ("bytes", T.LongType()), ("unit_price", MONEY),
)
PLAYLIST = _struct(("playlist_id", ID), ("name", TEXT))
PLAYLIST_TRACK = _struct(("playlist_id", ID), ("track_id", ID))
SHOPPER = _struct(
    ("customer_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("company", TEXT),
    ("address", TEXT), ("city", TEXT), ("state", TEXT), ("country", TEXT),
    ("postal_code", TEXT), ("phone", TEXT), ("fax", TEXT), ("email", TEXT),
    ("support_rep_id", ID),
)
INVOICE = _struct(
    ("invoice_id", ID), ("customer_id", ID), ("invoice_date", TS), ("billing_address", TEXT),
    ("billing_city", TEXT), ("billing_state", TEXT), ("billing_country", TEXT),
    ("billing_postal_code", TEXT), ("total", MONEY), ("loaded_at", TS),
)
INVOICE_LINE = _struct(
    ("invoice_line_id", ID), ("invoice_id", ID), ("track_id", ID), ("unit_price", MONEY),
    ("quantity", T.IntegerType()),
)

TABLES: dict[str, T.StructType] = {
    "employee": EMPLOYEE,
    "genre": GENRE,
    "media_type": MEDIA_TYPE,
    "artist": ARTIST,
    "album": ALBUM,
    "track": TRACK,
    "playlist": PLAYLIST,
    "playlist_track": PLAYLIST_TRACK,
    "shopper": SHOPPER,
    "invoice": INVOICE,
    "invoice_line": INVOICE_LINE,
}

# Tables that only some jobs read: invoices as delivered, file after file, and sales in the store's app.
INVOICE_FEED = _struct(
    ("invoice_id", ID), ("customer_id", ID), ("invoice_date", TS), ("billing_city", TEXT),
    ("billing_country", TEXT), ("total", MONEY), ("loaded_at", TS),
)
APP_SALE = _struct(("invoice_id", ID), ("customer_id", ID), ("track_id", ID), ("sold_at", TS))
INVOICE_FEEDS = ("invoice_feed_1", "invoice_feed_2", "invoice_feed_3", "invoice_feed_4")
SIDE_TABLES: dict[str, T.StructType] = {name: INVOICE_FEED for name in INVOICE_FEEDS} | {"app_sale": APP_SALE}

# Tables whose size is fixed by the business (staff, genres, media types), not by sales volume.
FIXED_SIZE = frozenset({"employee", "genre", "media_type"})
