"""Run one batch job over a folder of input tables and write its outputs.

    python -m tallyframe JOB INPUT_FOLDER OUTPUT_FOLDER
    spark-submit --py-files tallyframe.zip tallyframe/__main__.py JOB INPUT_FOLDER OUTPUT_FOLDER

The jobs on posts, ratings and words also take a text file, or a folder of text
files, as their input: add ``--text``.

Jobs named ``..._stream`` go through the files of their input table that are new since the last
run with the same OUTPUT_FOLDER, which also keeps their progress.  ``file_requests_stream`` reads
``file_requests.parquet`` (seq, op, key, path); ``--settled N`` says that no request below N will
arrive any more, so that only their files are written.  ``ingest_files`` reads ``files.parquet``
(key, path).

``create_object_table`` stores ``store_objects.parquet`` as a table in hash buckets, and
``update_object_table`` applies ``store_changes.parquet`` to the table in OUTPUT_FOLDER.

Each job writes its result table(s) as Parquet, plus its quarantine of bad lines
and its text report where it has them, under OUTPUT_FOLDER.  Intermediate saved
tables go to the session's ``spark.checkpoint.dir``, which on a cluster must be
shared storage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyframe.plans import objects, posts, ratings, restaurants, text
from tallyframe.sources.files import ingest_files
from tallyframe.plans.outputs import JobOutput
from tallyframe.sources.tables import read_lines, table_path
from tallyframe.streaming import queries as streams

#: Jobs on raw lines, which may be text files.
LINE_JOBS = {
    "word_count": text.run_word_count,
    "read_posts": posts.run_read_posts,
    "photo_impact": posts.run_photo_impact,
    "hour_impact": posts.run_hour_impact,
    "read_ratings": ratings.run_read_ratings,
    "movie_average": ratings.run_movie_average,
    "co_rating_graph": ratings.run_co_rating_graph,
}
JOBS = LINE_JOBS | {
    "apply_changes": objects.run_apply_changes,
    "put_if_absent": objects.run_put_if_absent,
    "remove_objects": objects.run_remove_objects,
    "restaurant_answers": restaurants.run_restaurant_answers,
    "restaurants_near": restaurants.run_restaurants_near,
}
#: Jobs on a table in hash buckets, which stays in the output folder.
TABLE_JOBS = {
    "create_object_table": objects.run_create_object_table,
    "update_object_table": objects.run_update_object_table,
}
#: Jobs that go on where their last run stopped.
STREAM_JOBS = {
    "word_count_stream": streams.word_count_stream_query,
    "photo_impact_stream": streams.photo_impact_stream_query,
    "hour_impact_stream": streams.hour_impact_stream_query,
    "movie_average_stream": streams.movie_average_stream_query,
    "co_rating_graph_stream": streams.co_rating_graph_stream_query,
    "restaurant_answers_stream": streams.restaurant_answers_stream_query,
    "stream_changes": streams.stream_changes_query,
    "file_requests_stream": streams.run_file_requests,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *TABLE_JOBS, *STREAM_JOBS, "export_files", "ingest_files"]))
    parser.add_argument("input", help="folder holding the job's input tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the job's outputs to")
    parser.add_argument("--text", action="store_true", help="input is a text file or a folder of text files")
    parser.add_argument("--settled", type=int, help="serve only file requests below this number")
    args = parser.parse_args(argv)
    if args.text and args.job not in LINE_JOBS:
        parser.error(f"--text goes with {', '.join(LINE_JOBS)}")
    spark = SparkSession.builder.appName(f"tallyframe-{args.job}").getOrCreate()
    if args.job == "export_files":
        objects.run_export_files(spark, args.input, args.output)
    elif args.job == "ingest_files":
        JobOutput(spark, args.output).table("objects", ingest_files(spark.read.parquet(table_path(args.input, "files"))))
    elif args.job in TABLE_JOBS:
        TABLE_JOBS[args.job](spark, args.input, args.output)
    elif args.job in STREAM_JOBS:
        options = {"settled": args.settled} if args.job == "file_requests_stream" else {}
        result = STREAM_JOBS[args.job](spark, args.input, f"{args.output.rstrip('/')}/progress", **options)
        JobOutput(spark, args.output).table(args.job, result)
    elif args.text:
        LINE_JOBS[args.job](spark, args.input, JobOutput(spark, args.output), read_lines(spark, args.input))
    else:
        JOBS[args.job](spark, args.input, JobOutput(spark, args.output))


if __name__ == "__main__":
    main()
