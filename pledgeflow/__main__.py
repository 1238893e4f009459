"""Run the jobs from the command line, for example with spark-submit.

    python -m pledgeflow wordcount --input stories/ --k 10
    python -m pledgeflow prepare --input campaigns.parquet --output prepared/
    python -m pledgeflow ingest --lines csv_lines.parquet --raw raw/ --quarantine quarantine/
    python -m pledgeflow train --input training_set.parquet --model models/tuned
    python -m pledgeflow score --model models/tuned --input open_campaigns.parquet --output scores/

Each job prints its reports and writes its outputs; settings such as the master
and ``spark.checkpoint.dir`` come from spark-submit or the Spark configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pledgeflow", description="Crowdfunding-campaign jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    words = jobs.add_parser("wordcount", help="top words of text files, raw and case-folded")
    words.add_argument("--input", required=True, help="text files, one line per row")
    words.add_argument("--k", type=int, default=10)

    prepare = jobs.add_parser("prepare", help="raw campaign export -> prepared Parquet")
    prepare.add_argument("--input", required=True)
    prepare.add_argument("--output", required=True, help="must not exist yet")
    prepare.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    ingest = jobs.add_parser("ingest", help="CSV exports -> raw table and quarantine")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of CSV export files")
    source.add_argument("--lines", help="Parquet table of file_name, line_no, line")
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--quarantine", required=True)

    train = jobs.add_parser("train", help="fit base and tuned classifiers, save the tuned one")
    train.add_argument("--input", required=True, help="Parquet classifier input")
    train.add_argument("--model", required=True, help="model folder, overwritten")

    score = jobs.add_parser("score", help="score unfinished raw campaigns with a saved model")
    score.add_argument("--model", required=True)
    score.add_argument("--input", required=True, help="Parquet raw campaigns")
    score.add_argument("--output", required=True, help="must not exist yet")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"pledgeflow-{args.job}").getOrCreate()
    if args.job == "wordcount":
        from pledgeflow.plans.words import run_word_frequencies

        run_word_frequencies(spark, args.input, args.k).orderBy("mode", "rank").show(2 * args.k, truncate=False)
    elif args.job == "prepare":
        from pledgeflow.plans import prepare

        run = prepare.run(spark, args.input, args.output, args.format)
        run.shape.show()
        run.numeric_summary.show()
    elif args.job == "ingest":
        from pledgeflow.plans.csv_ingest import ingest_files, ingest_lines

        if args.files:
            run = ingest_files(spark, args.files, args.raw, args.quarantine)
        else:
            run = ingest_lines(spark.read.parquet(args.lines), args.raw, args.quarantine)
        print(f"accepted {run.accepted.count()} records, quarantined {run.malformed.count()}")
    elif args.job == "train":
        from pledgeflow.plans.models import run_training

        run = run_training(spark, args.input, args.model)
        run.left_out.show()
        run.confusion.orderBy("model", "final_status", "prediction").show()
    elif args.job == "score":
        from pledgeflow.plans.models import score_rows

        score_rows(PipelineModel.load(args.model), spark.read.parquet(args.input)).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
