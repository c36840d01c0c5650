"""Synthetic run events and shopper lookups. Half are duplicated to simulate redelivery."""

from tests.awkward.lines import OTHER_VALID, VALID
from tests.tables import at, make_run_event, make_lookup


def run_events():
    rows = [
        # Two start events and two finish events, out of order.
        make_run_event(1, "finished", 8.5),
        make_run_event(1, "started", 7.0002, stores=["b", "a"], notes="first"),
        make_run_event(1, "started", 7.0002, stores=[], notes="second"),
        make_run_event(1, "file_ok", 7.5, chain="a", file_name="x", rows_read=5),
        make_run_event(1, "file_ok", 7.5),
        make_run_event(1, "chain_error", 7.6, chain="b", rows_read=9),
        make_run_event(1, "finished", 8),
        # Same start time as run 1, with no finish event.
        make_run_event(2, "started", 7.0002),
        make_run_event(2, "file_error", 8, chain="c"),
        # No start event.
        make_run_event(3, "file_ok"),
        # Finish time precedes start time.
        make_run_event(4, "started", 9.0002),
        make_run_event(4, "finished", 8),
    ]
    return rows + rows[::2]


def lookups():
    baskets = {
        1: [VALID, f" {VALID}", "only", "orphan"],
        2: ["unknown"],
        3: [""],
        4: ["only", "unknown"],
        5: [OTHER_VALID],
        None: [VALID],
    }
    rows = [
        make_lookup(visit, barcode=barcode)
        for visit in baskets
        for barcode in baskets[visit]
    ]
    # This visit began two days ago.
    rows.append(make_lookup(5, barcode=VALID, asked_at=at(2, 23.9)))
    searches = [
        "sok",
        "SOK, sok!",
        "so",
        "5 l sok",
        "",
        "?",
        "čaj",
        "c aj",
        "sok nepoznato",
        None,
    ]
    rows += [make_lookup(search_text=text) for text in searches + searches[:2]]
    return rows + rows[::2]
