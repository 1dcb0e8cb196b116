"""Run the alerting service on a live broker topic.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 roomwatch/service.py \\
        --brokers HOST:9092 --topics site1_building_sensors,site2_building_sensors \\
        --rules rules.csv --out DIR --checkpoint DIR --every "30 seconds"

Reads from the earliest offset on, and after a restart from where it stopped.  Alerts go to the
topics of each site.  Without ``--every`` the service drains what is there and stops.  With ``--to-files`` alerts
are written below ``--out`` instead of the broker, and with ``--watch`` window alerts are printed too.  The password is
read from the environment variable that ``--password-variable`` names.

The broker may get an alert again when the service is stopped while it sends; files never do.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomwatch.session import build_session
from roomwatch.sources.rules import read_rules_csv
from roomwatch.streaming import jobs, sinks, sources


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roomwatch.service", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--brokers", required=True, help="host:port, comma-separated")
    p.add_argument("--topics", required=True, help="reading topics, comma-separated")
    p.add_argument("--rules", required=True, help="CSV file of alert rules")
    p.add_argument("--out", required=True, help="folder of the service's tables")
    p.add_argument("--checkpoint", required=True, help="shared folder that outlives the service")
    p.add_argument("--username")
    p.add_argument("--password-variable", default="BROKER_PASSWORD")
    p.add_argument("--every", help="time between micro-batches, such as '30 seconds'")
    p.add_argument("--max-records", type=int, help="records per micro-batch at most")
    p.add_argument("--dedup-horizon", help="how far apart copies of a record can arrive; by default any time")
    p.add_argument("--to-files", action="store_true")
    p.add_argument("--watch", action="store_true")
    return p


def start(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    """Assemble the service's queries from its settings and start them."""
    login = {"brokers": args.brokers, "username": args.username, "password": os.environ.get(args.password_variable)}
    feed = sources.read_kafka(spark, sources.kafka_options(**login, topic=args.topics, max_offsets_per_trigger=args.max_records))
    # As they are at the start, for all micro-batches.
    rules = read_rules_csv(spark, args.rules).checkpoint()
    to_broker = None if args.to_files else sources.kafka_options(**login, subscribe=False)
    queries = jobs.start_alert_service(feed, rules, args.out, args.checkpoint, args.every, args.dedup_horizon, to_broker)
    if args.watch:
        shown = jobs.window_alert_stream(feed, rules, max_ahead=jobs.MAX_AHEAD_SECONDS)
        queries.append(sinks.start_console(shown, f"{args.checkpoint}/watch", every=args.every))
    return queries


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(app_name="roomwatch-service")
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{args.checkpoint}/session")
    queries = start(spark, args)
    try:
        if args.every:
            # None of them ends by itself; one that fails ends the service.
            spark.streams.awaitAnyTermination()
        for query in queries:
            sinks.drain(query)
    finally:
        for query in queries:
            query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
