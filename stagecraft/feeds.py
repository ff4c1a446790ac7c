"""The four telephony feeds and how each one merges into its store."""

from __future__ import annotations

from dataclasses import dataclass

INSERT_ONLY = "insert_only"
UPSERT = "upsert"


@dataclass(frozen=True)
class Feed:
    """One feed: its stage prefix, the tables it reads, and its merge rule."""

    name: str          # stage prefix and the feed label used in reports
    table_name: str    # the store's name in audit rows
    feed_table: str    # table of staged lines
    store_table: str   # keyed store before a load
    mode: str          # INSERT_ONLY or UPSERT

    @property
    def upsert(self) -> bool:
        return self.mode == UPSERT


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("call", "CALLS", "call_feed", "call_store", INSERT_ONLY),
        Feed("extension", "EXTENSIONS", "extension_feed", "extension_store", UPSERT),
        Feed("ivr_call", "IVR_CALLS", "ivr_call_feed", "ivr_call_store", INSERT_ONLY),
        Feed("ivr_extension", "IVR_EXTENSIONS", "ivr_extension_feed", "ivr_extension_store", UPSERT),
    )
}

# The daily workflow runs two independent chains; the second load of a chain waits for the first.
CHAINS: tuple[tuple[str, str], ...] = (("call", "extension"), ("ivr_call", "ivr_extension"))


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None
