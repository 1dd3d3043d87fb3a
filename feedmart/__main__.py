"""``python -m feedmart LANDED WAREHOUSE``: load what landed, rebuild the marts, check all tables.

LANDED holds gh_event_pages, hn_rankings and hn_items as Parquet; WAREHOUSE is
the folder of the stored tables, which is made if it isn't there. Prints a row
per table and what failed; ends with status 1 if anything did.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import SparkSession

from feedmart.plans.cycle import run_cycle
from feedmart.session import configure
from feedmart.sources.warehouse import Warehouse, read_input


def main(landed: str, warehouse: str) -> int:
    spark = configure(SparkSession.builder.appName("feedmart").getOrCreate())
    feeds = [read_input(spark, landed, name) for name in ("gh_event_pages", "hn_rankings", "hn_items")]
    result = run_cycle(Warehouse(spark, warehouse), *feeds, dt.datetime.now(dt.timezone.utc))
    result.tables.orderBy("table_name").show(truncate=False)
    for stage, error in result.errors.items():
        print(f"{stage}: {error}", file=sys.stderr)
    return 1 if result.errors else 0


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    sys.exit(main(*sys.argv[1:]))
