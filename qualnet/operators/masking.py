"""Site masking: a random one-to-one numbering of sites, applied to every table."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.functions.sequence import dense_sequence

MASK_COLUMNS = ("sitenum", "site_anon")
#: Stable masks number up to two to this power of sites.
SITE_BITS = 20
#: Labels of rows over the whole network.
PSEUDO_SITES = ("total", "all", "allsite_median", "allsite_mean")


def site_mask(sites: DataFrame, seed: int | None = None, label: str = "site ") -> DataFrame:
    """Distinct sites with ``sitenum`` 1..n in a random order and ``site_anon``.

    The order is a seeded hash of the site name (ties broken by the name), so
    it is random per seed yet reproducible, and numbering needs no
    single-task sort.
    """
    seed = secrets.randbits(31) if seed is None else seed
    distinct = sites.select("site").filter(F.col("site").isNotNull()).distinct()
    keyed = distinct.withColumn("_h", F.xxhash64(F.col("site"), F.lit(seed)))
    numbered = dense_sequence(keyed, ["_h", "site"], name="sitenum")
    return numbered.select("site", F.col("sitenum").cast("int").alias("sitenum"),
                           F.concat(F.lit(label), F.col("sitenum").cast("string")).alias("site_anon"))


def stable_site_mask(first_seen: DataFrame, secret: str, label: str = "site ") -> DataFrame:
    """Labels that a site keeps from cycle to cycle, whichever sites join later.

    ``first_seen`` has one row per site with the first ``version`` that has it.
    Sites are counted in the order of that version, and within it of a hash
    that only the secret's owner can compute, so later sites never move earlier ones.
    The count then goes through a permutation of the numbers up to 2**20 that the
    secret chooses: no two sites can meet, and a number tells nothing about when a site joined.
    """
    def part(name: str) -> int:
        return int.from_bytes(hashlib.sha256(f"{name}:{secret}".encode()).digest()[:4], "big")

    size = 1 << SITE_BITS
    keyed = first_seen.select("site", "version", F.sha2(F.concat(F.lit(f"{secret}\n"), "site"), 256).alias("_key"))
    place = F.when(F.col("_place") > size, F.raise_error(F.lit(f"more than {size} sites"))).otherwise(F.col("_place"))
    # Odd factors, sums and a shifted exclusive or each have an inverse modulo a power of two.
    moved = (place * (part("factor") % size | 1) + part("sum") % size) % size
    mixed = moved.bitwiseXOR(F.shiftright(moved, SITE_BITS // 2)) * (part("second") % size | 1) % size + 1
    numbered = dense_sequence(keyed, ["version", "_key", "site"], "_place").withColumn("sitenum", mixed.cast("long"))
    return numbered.select("site", "sitenum", F.concat(F.lit(label), F.col("sitenum").cast("string")).alias("site_anon"))


def attach_mask(table: DataFrame, mask: DataFrame, keep_labels: tuple[str, ...] = ("total",)) -> DataFrame:
    """Add ``sitenum`` and ``site_anon``; earlier masks are replaced.

    Pseudo-sites such as 'total' keep their label and get no number.
    """
    base = table.drop(*[c for c in MASK_COLUMNS if c in table.columns])
    out = base.join(mask, "site", "left")
    kept = F.col("site").isin(*keep_labels)
    return out.withColumn("site_anon", F.when(kept, F.col("site")).otherwise(F.col("site_anon"))) \
        .withColumn("sitenum", F.when(kept, F.lit(None).cast("int")).otherwise(F.col("sitenum")))


def replace_sites(table: DataFrame, mask: DataFrame) -> DataFrame:
    """Put each site's label in place of its name and add ``sitenum``.

    Pseudo-sites of network rows keep their label. A site that the mask lacks,
    or a missing one, becomes 'unknown site', so no name can slip through.
    """
    columns = [c for c in table.columns if c not in MASK_COLUMNS]
    label = (F.when(F.col("site").isin(*PSEUDO_SITES), F.col("site"))
             .otherwise(F.coalesce("site_anon", F.lit("unknown site"))))
    return (table.select(*columns).join(mask.filter(~F.col("site").isin(*PSEUDO_SITES)), "site", "left")
            .select(*[label.alias(c) if c == "site" else F.col(c) for c in columns], "sitenum"))


def site_tables(tables: Mapping[str, DataFrame], marker: str = "pp",
                exclude: tuple[str, ...] = ("redcap", "review")) -> list[str]:
    """Names of post-processed tables that carry a site column, review exports excluded."""
    return [name for name, df in tables.items()
            if marker in name and not any(x in name for x in exclude) and "site" in df.columns]
