"""Command-line entry for scheduled runs, e.g. with spark-submit:

    spark-submit station_climate/cli.py reports --tables /data/climate --out /reports/2024-06
    spark-submit station_climate/cli.py fetch-reports --roster /config/stations.txt \\
        --url-template 'https://archive.example/stationdata/{station}data.txt' --out /reports/2024-06
    spark-submit station_climate/cli.py current-documents --landing /landing/doc_lines \\
        --state /tables/current_documents --checkpoint /checkpoints/current_documents

The session comes from the submit command (master, memory, checkpoint dir).
"""

import argparse
import os
import sys


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("station-climate").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="station_climate")
    sub = parser.add_subparsers(dest="command", required=True)
    reports = sub.add_parser("reports", help="roster and landed documents to eleven CSV reports")
    reports.add_argument("--tables", required=True, help="folder with roster_lines and doc_lines parquet")
    reports.add_argument("--out", required=True, help="output folder for the report set")
    reports.add_argument("--month", type=int, default=5)
    reports.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    fetched = sub.add_parser("fetch-reports", help="roster text and station URLs to eleven CSV reports")
    fetched.add_argument("--roster", required=True, help="text file(s) of comma-separated station names")
    fetched.add_argument("--url-template", required=True, help="URL with {station}, e.g. https://host/{station}data.txt")
    fetched.add_argument("--out", required=True, help="output folder for the report set")
    fetched.add_argument("--month", type=int, default=5)
    fetched.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    docs = sub.add_parser("current-documents", help="fold newly landed document lines into the current state")
    docs.add_argument("--landing", required=True, help="folder where doc_lines parquet files land")
    docs.add_argument("--state", required=True, help="versioned state table")
    docs.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    args = parser.parse_args(argv)

    spark = _session()
    from station_climate.sources.tables import read_table

    if args.command == "reports":
        from station_climate.plans.pipeline import weather_report_run

        result = weather_report_run(
            read_table(spark, args.tables, "roster_lines"),
            read_table(spark, args.tables, "doc_lines"),
            args.out,
            month=args.month,
            mode=args.mode,
        )
        print(f"wrote {result.count()} report rows to {args.out}")
    elif args.command == "fetch-reports":
        from station_climate.plans.pipeline import fetched_report_run
        from station_climate.sources.roster import read_roster_text

        manifest = read_roster_text(spark, args.roster)
        result = fetched_report_run(manifest, args.url_template, args.out, month=args.month, mode=args.mode)
        print(f"wrote {result.count()} report rows to {args.out}")
    else:
        from station_climate.sinks.tables import BucketedVersionedTable
        from station_climate.streaming.documents import maintain_current_documents

        state = BucketedVersionedTable(spark, args.state)
        schema = spark.read.parquet(args.landing).schema
        maintain_current_documents(spark, args.landing, schema, state, args.checkpoint)
        print(f"state committed at version {state.current_sequence()}")
    return 0


if __name__ == "__main__":
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
