"""Command line: ``python -m tillstar <job> ...``.

Jobs:
  load      full batch load of transaction and master folders into a warehouse
  append    incremental load that skips order ids the warehouse already holds
  stream    watch a transaction folder and load arriving files continuously
  audit     count key violations of a stored star
  report    write one report over a stored star to a Parquet folder
"""

from __future__ import annotations

import argparse

from tillstar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillstar")
    sub = parser.add_subparsers(dest="job", required=True)
    for job in ("load", "append", "stream"):
        p = sub.add_parser(job)
        p.add_argument("--feed", required=True, help="folder of transaction CSV files")
        p.add_argument("--master", required=True, help="folder of product master CSV files")
        p.add_argument("--warehouse", required=True, help="warehouse folder")
        if job == "stream":
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--output", required=True, help="folder for stream side tables")
            p.add_argument("--max-files", type=int, default=100)
            p.add_argument("--every", default="1 minute")
            p.add_argument("--once", action="store_true", help="process present files, then stop")
    p = sub.add_parser("audit")
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("report")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--name", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    from tillstar.plans import warehouse
    if args.job == "load":
        warehouse.load_warehouse_from_folders(spark, args.feed, args.master, args.warehouse)
    elif args.job == "append":
        from tillstar.sources.delivered_files import read_delivered_lines
        warehouse.load_warehouse_incremental(spark, read_delivered_lines(spark, args.feed),
                                             read_delivered_lines(spark, args.master),
                                             args.warehouse)
    elif args.job == "stream":
        from tillstar.sources.delivered_files import read_delivered_lines
        from tillstar.streaming.feed_stream import FeedStream
        stream = FeedStream(spark, args.feed, lambda s: read_delivered_lines(s, args.master),
                            output=args.output, checkpoint=args.checkpoint,
                            max_files_per_batch=args.max_files, warehouse=args.warehouse)
        if args.once:
            stream.run_available()
        else:
            stream.start(args.every).awaitTermination()
    elif args.job == "audit":
        from tillstar.operators.audit import integrity_audit
        integrity_audit(warehouse.read_star(spark, args.warehouse)).show(truncate=False)
    elif args.job == "report":
        from tillstar.plans import approx, reports
        report = getattr(reports, args.name, None) or getattr(approx, args.name)
        report(warehouse.sales_wide(spark, args.warehouse)).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
