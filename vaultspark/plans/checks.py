"""The warehouse's 102 declared data checks."""

from __future__ import annotations

from vaultspark.operators.quality import Check
from vaultspark.plans.model import (
    COMIC,
    DATES,
    DIMENSIONS,
    ENTITIES,
    FACT,
    FACT_KEY,
    LINKS_ALL,
    SOURCE,
)


def vault_checks() -> list[Check]:
    """Checks of hubs, links and satellites."""
    out: list[Check] = []
    for e in ENTITIES:
        out += [
            Check(e.hub, e.hub_hash, "unique"),
            Check(e.hub, e.hub_hash, "not_null"),
            Check(e.hub, e.bk_col, "not_null"),
            Check(e.hub, "source_nm", "not_null"),
            Check(e.hub, "source_nm", "accepted_values", values=(SOURCE,)),
        ]
    for lk in LINKS_ALL:
        out += [
            Check(lk.name, lk.link_hash, "unique"),
            Check(lk.name, lk.link_hash, "not_null"),
            Check(lk.name, COMIC.hub_hash, "not_null"),
            Check(lk.name, lk.far.hub_hash, "not_null"),
            Check(lk.name, COMIC.hub_hash, "relationships", parent=COMIC.hub, parent_field=COMIC.hub_hash),
            Check(lk.name, lk.far.hub_hash, "relationships", parent=lk.far.hub, parent_field=lk.far.hub_hash),
        ]
    for e in ENTITIES:
        open_only = f"{e.meta.valid_to} = timestamp_ntz'9999-12-31 00:00:00'"
        payload = ["comic_safe_title_txt"] if e is COMIC else e.sat_payload
        out += [
            # One open version per key: the hub hash is unique among open versions.
            Check(e.sat, e.hub_hash, "unique", where=open_only),
            Check(e.sat, e.meta.version, "unique"),
            Check(e.sat, e.meta.version, "not_null"),
            Check(e.sat, e.hub_hash, "not_null"),
            *[Check(e.sat, p, "not_null") for p in payload],
            Check(e.sat, e.hub_hash, "relationships", parent=e.hub, parent_field=e.hub_hash),
        ]
    return out


def mart_checks() -> list[Check]:
    """Checks of the dimensions and the fact."""
    out: list[Check] = []
    for d in DIMENSIONS:
        out += [Check(d.name, d.key, "unique"), Check(d.name, d.key, "not_null")]
        if d.entity is COMIC:
            out.append(Check(d.name, "safe_title_txt", "not_null"))
        if d.entity is DATES:
            out += [Check(d.name, c, "not_null") for c in ("day_nr", "month_nr", "year_nr")]
    dim_of = {d.entity.name: d for d in DIMENSIONS}
    out += [
        Check(FACT, FACT_KEY, "unique"),
        Check(FACT, FACT_KEY, "not_null"),
        Check(FACT, FACT_KEY, "relationships", parent=dim_of["comic"].name, parent_field="comic_id"),
    ]
    for lk in LINKS_ALL:
        d = dim_of[lk.far.name]
        out.append(Check(FACT, lk.fact_col, "relationships", parent=d.name, parent_field=d.key))
    return out


def all_checks() -> list[Check]:
    return vault_checks() + mart_checks()


# Tables each mart is built from: a failed check on one of them skips the mart.
MART_INPUTS: dict[str, tuple[str, ...]] = {
    **{d.name: (d.entity.hub, d.entity.sat) for d in DIMENSIONS},
    FACT: (COMIC.hub, COMIC.sat, *[lk.name for lk in LINKS_ALL],
           *[lk.far.hub for lk in LINKS_ALL], *[lk.far.sat for lk in LINKS_ALL]),
}
