"""Run one load job from paths alone.

    spark-submit run_job.py JOB INPUT OUTPUT [--store STORE]

The ``ingest`` jobs merge INPUT into the alert store at STORE and write a new
snapshot under OUTPUT; ``ingest-all`` takes a folder with any of alert_rows,
alert_docs, exports and workbooks. The ``clean`` jobs write a cleaned table to
OUTPUT, and ``report-workbooks`` a summary report for every workbook of INPUT.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from alertlake.plans import deliveries, ingest, store


def report_workbooks(spark: SparkSession, folder: str, out_path: str) -> str:
    return deliveries.report_workbook_folder(spark, folder, out_path, datetime.now().strftime("%Y-%m-%d %H:%M:%S"))


CLEAN = {"clean-rows": ingest.clean_rows_to_table, "clean-workbooks": ingest.clean_workbook_folder, "report-workbooks": report_workbooks}
INGEST = {"ingest-rows": store.ingest_rows_into_store, "ingest-csv": ingest.ingest_csv_folder, "ingest-all": deliveries.load_delivery}


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[*CLEAN, *INGEST])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--store", help="store table or snapshot that an ingest job merges into")
    args = parser.parse_args(arguments)
    if args.job in INGEST and not args.store:
        parser.error(f"{args.job} needs --store")
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    if args.job in CLEAN:
        written = CLEAN[args.job](spark, args.input, args.output)
    else:
        written = INGEST[args.job](spark, args.input, args.store, args.output)
    print(written if isinstance(written, str) else "\n".join(written))


if __name__ == "__main__":
    main()
