"""Business rules shared across jobs."""

from datetime import date

# Snapshot date of the exported tables. Queries over an export use it as the default for "today";
# jobs always take the date as an argument.
EXPORT_DAY = date(2026, 4, 2)

# Daily prices older than this many days are deleted from the price table.
RETENTION_DAYS = 7

# A price list may arrive up to this many days late and still count for its effective date.
GRACE_DAYS = 2

# This in-store code is shared by all kinds of loose goods, so it does not identify a product.
IN_STORE_BARCODE = "2000000000008"
