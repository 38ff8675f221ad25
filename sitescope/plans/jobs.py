"""The batch and streaming jobs, each runnable on its own.

Each job takes its input folder and output location as parameters and writes its
table to a new folder (by default one below the shared checkpoint root). Run one with

    python -m sitescope.plans.jobs <job> --data <input folder> [--output <folder>] ...

Input tables are read as ``<input folder>/<table>.parquet``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators import businesses as biz
from sitescope.operators import demographics as demo
from sitescope.operators import feed as fd
from sitescope.operators import reviews as rv
from sitescope.operators import search as srch
from sitescope.operators.sentiment import fit_sentiment_model, score
from sitescope.plans.customers import customer_reach, repaired_businesses, shared_customers
from sitescope.plans.locations import business_rank, location_rank_history, score_weights, unserved_locations
from sitescope.plans.messages import incoming_reviews, sentiment_drift
from sitescope.plans.sentiment import labelled_split, saved_model, score_all_reviews, trained_model, tune_model
from sitescope.session import build_session, cut_lineage, fresh_path
from sitescope.sources.jdbc import read_jdbc, write_jdbc
from sitescope.sources.merged import MergedTable
from sitescope.sources.models import load_model, save_model
from sitescope.sources.sinks import write_and_read, write_table
from sitescope.sources.tables import read_census_csv, read_table, read_table_stream, read_zipcodes_csv
from sitescope.streaming.sinks import start_folder_sink, start_topic_sink


def zipcode_income_job(spark: SparkSession, data_dir: str, output: str | None = None,
                       census_csv: str | None = None, zipcodes_csv: str | None = None) -> DataFrame:
    """Write the zipcode_income table: income and largest population group per zip code.

    The census extract and the zip code list may also be given as CSV files with a
    header; they are read as text and typed by the job.
    """
    census = read_census_csv(spark, census_csv) if census_csv else read_table(spark, data_dir, "census_county")
    zips = read_zipcodes_csv(spark, zipcodes_csv) if zipcodes_csv else read_table(spark, data_dir, "zip_county")
    rows = demo.zipcode_income(census, zips, read_table(spark, data_dir, "state_names"))
    return write_and_read(spark, rows, output or fresh_path(spark, "zipcode_income"), sort_key="zipcode")


def business_attr_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the business_attr serving table, sorted by postal code for lookups."""
    rows = biz.business_attr(read_table(spark, data_dir, "businesses"))
    return write_and_read(spark, rows, output or fresh_path(spark, "business_attr"), sort_key="postal_code")


def review_ingest_job(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Keep each valid review once; write invalid rows, once each, to the quarantine."""
    valid, invalid = rv.review_ingest(read_table(spark, data_dir, "reviews"))
    write_table(invalid, quarantine or fresh_path(spark, "review_quarantine"))
    return write_and_read(spark, valid, output or fresh_path(spark, "reviews_valid"))


def business_geo_check_job(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Flag every business's placement; write the failing ones to the quarantine."""
    checks = biz.business_geo_check(read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "zip_county"))
    out = write_and_read(spark, checks, output or fresh_path(spark, "business_geo_check"))
    write_table(biz.failing_geo_checks(out), quarantine or fresh_path(spark, "business_quarantine"))
    return out


def sentiment_training_job(spark: SparkSession, data_dir: str, output: str | None = None, seed: int = rv.DEFAULT_SEED,
                           model_path: str | None = None) -> DataFrame:
    """Train on the train half, save the model (cleaning included), store test-half probabilities.

    Without ``model_path`` the model lives at the default location for this input and
    seed, and is reused when already there. A given ``model_path`` must not exist yet.
    """
    split = labelled_split(spark, data_dir, seed)
    if model_path is None:
        model = trained_model(spark, data_dir, seed)
    else:
        model = fit_sentiment_model(split.where(F.col("split") == "train").drop("split"))
        save_model(model, model_path)
    test = split.where(F.col("split") == "test")
    rows = score(model, test, "review_id")
    return write_and_read(spark, rows, output or fresh_path(spark, "business_sentiment"))


def review_scoring_job(spark: SparkSession, data_dir: str, output: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score every review with the saved model; write the business_sentiment table."""
    model = load_model(model_path) if model_path else trained_model(spark, data_dir)
    rows = score_all_reviews(spark, data_dir, model)
    return write_and_read(spark, rows, output or fresh_path(spark, "business_sentiment"))


def business_sentiment_upsert(spark: SparkSession, table_root: str, batch: DataFrame) -> DataFrame:
    """Merge review scores into the business_sentiment table by review_id.

    The batch's row wins where it has the review_id; stored rows stay elsewhere. Readers
    see the old or the new version, never a half-merged one.
    """
    incoming = batch.select("review_id", "business_id", "probability_positive")
    return MergedTable(table_root, ["review_id"]).merge(spark, incoming)


def business_sentiment_upsert_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all reviews and merge the scores twice into an empty table: the result is unchanged."""
    root = fresh_path(spark, "business_sentiment_table")
    # Scored once and checkpointed, so the second merge does not score every review again.
    scores = cut_lineage(score_all_reviews(spark, data_dir, trained_model(spark, data_dir)))
    business_sentiment_upsert(spark, root, scores)
    return business_sentiment_upsert(spark, root, scores)


def location_rank_job(spark: SparkSession, data_dir: str, output: str | None = None,
                      business_sentiment: str | None = None, zipcode_income: str | None = None, score_weights: str | None = None) -> DataFrame:
    """Write the business_rank table.

    ``business_sentiment`` and ``zipcode_income`` name tables written by the scoring and
    income jobs; without them the job derives both from its inputs. ``score_weights`` names a table of learned
    weights; without it, or if it holds none, the usual weights count.
    """
    scores = spark.read.parquet(business_sentiment) if business_sentiment else None
    income = spark.read.parquet(zipcode_income) if zipcode_income else None
    learned = {r["measure"]: r["weight"] for r in spark.read.parquet(score_weights).where("weight is not null").collect()} if score_weights else None
    rank = business_rank(spark, data_dir, review_scores=scores, zip_income=income, weights=learned)
    return write_and_read(spark, rank, output or fresh_path(spark, "business_rank"), sort_key="postal_code")


def location_rank_history_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the location_rank_history table: business_rank at the end of each month."""
    rows = location_rank_history(spark, data_dir)
    return write_and_read(spark, rows, output or fresh_path(spark, "location_rank_history"), sort_key="postal_code")


def score_weights_job(spark: SparkSession, data_dir: str, output: str | None = None, business_rank_table: str | None = None, penalty: float = 0.005) -> DataFrame:
    """Write the score_weights table: how much each location measure should weigh, which location_rank_job takes as its weights.

    ``business_rank_table`` names the table written by location_rank_job; without it the job builds it from its inputs.
    """
    rank = spark.read.parquet(business_rank_table) if business_rank_table else None
    return write_and_read(spark, score_weights(spark, data_dir, penalty, rank), output or fresh_path(spark, "score_weights"))


def unserved_locations_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the unserved_locations table: zip codes without a business of a category, by category."""
    return write_and_read(spark, unserved_locations(spark, data_dir), output or fresh_path(spark, "unserved_locations"), sort_key="category")


def shared_customers_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the shared_customers table: which categories have customers in common, more than chance would have it."""
    return write_and_read(spark, shared_customers(spark, data_dir), output or fresh_path(spark, "shared_customers"), sort_key="category")


def customer_reach_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the customer_reach table: how far each location draws its customers from."""
    return write_and_read(spark, customer_reach(spark, data_dir), output or fresh_path(spark, "customer_reach"), sort_key="postal_code")


def postal_code_repair_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the business listing with repaired postal codes; return each business's code and where it comes from.

    The listing has the columns of ``businesses``, and ``source`` and ``near_km``. Written as ``businesses.parquet`` beside the
    other input tables of a new folder, it is what the location jobs read.
    """
    listing = write_and_read(spark, repaired_businesses(spark, data_dir), output or fresh_path(spark, "repaired_businesses"))
    return listing.select("business_id", "postal_code", "source", "near_km")


def sentiment_drift_job(spark: SparkSession, data_dir: str, output: str | None = None, model_path: str | None = None, state: str | None = None) -> DataFrame:
    """Score the incoming reviews as a stream; write how well the scores agree with the stars, day by day.

    ``state`` names the folder of the stream's checkpoint and scored reviews: a later run with it scores
    only messages that are new since, and reports on all.
    """
    return write_and_read(spark, sentiment_drift(spark, data_dir, model_path, state), output or fresh_path(spark, "sentiment_drift"))


def review_merge_job(spark: SparkSession, data_dir: str, output: str | None = None, state: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Merge the reviews of the message topic into the stored reviews, and write the new review table.

    The table goes to a new folder, so readers of the last one see no half-merged rows. ``state`` keeps the log of incoming reviews and the
    stream's checkpoint: a later run with it reads new messages only, and the table is the same as if all had come at once. Incoming reviews without a
    business, text or stars from 1 to 5 change nothing; they are written to ``quarantine``.
    """
    root = fresh_path(spark, "review_merge")
    incoming = incoming_reviews(spark, data_dir, state or f"{root}/state")
    flagged = cut_lineage(rv.review_validity(incoming.withColumn("stars", F.col("star"))).withColumn("valid", F.col("valid") & F.col("business_id").isNotNull()).drop("stars"))
    write_table(flagged.where(~F.col("valid")).drop("valid"), quarantine or f"{root}/quarantine")
    stored, _ = rv.review_ingest(read_table(spark, data_dir, "reviews"))
    return write_and_read(spark, rv.merge_reviews(stored, flagged.where("valid")), output or f"{root}/reviews")


def sentiment_tuning_job(spark: SparkSession, data_dir: str, output: str | None = None, model_path: str | None = None, seed: int = rv.DEFAULT_SEED,
                         ngram_max=(1, 2, 3), reg_param=(0.001, 0.0001, 0.00001)) -> DataFrame:
    """Compare n-gram lengths and penalties on reviews held out of the train half; save the best model, fitted on the whole half.

    Writes one row for each setting. A given ``model_path`` must not exist yet.
    """
    settings = tune_model(spark, data_dir, seed, ngram_max, reg_param)
    longest, penalty = next((n, reg) for n, reg, _, best in settings if best)
    train = labelled_split(spark, data_dir, seed).where(F.col("split") == "train").drop("split")
    save_model(fit_sentiment_model(train, orders=tuple(range(1, longest + 1)), reg_param=penalty), model_path or fresh_path(spark, "tuned_model"))
    rows = spark.createDataFrame(settings, "ngram_max int, reg_param double, validation_auc double, best boolean")
    return write_and_read(spark, rows, output or fresh_path(spark, "sentiment_tuning"))


def location_search_job(spark: SparkSession, data_dir: str, output: str | None = None,
                        requests_dir: str | None = None, business_attr: str | None = None,
                        business_rank_table: str | None = None) -> DataFrame:
    """Answer every location request in bulk; write one nested row per request.

    ``business_attr`` and ``business_rank_table`` name the serving tables written by
    their jobs; without them the job builds both from its inputs.
    """
    requests = read_table(spark, requests_dir or data_dir, "location_requests")
    if business_attr:
        attr = spark.read.parquet(business_attr)
    else:
        attr = biz.business_attr(read_table(spark, data_dir, "businesses"))
    rank = spark.read.parquet(business_rank_table) if business_rank_table else business_rank(spark, data_dir)
    rows = srch.search_responses(requests, attr, rank)
    return write_and_read(spark, rows, output or fresh_path(spark, "location_search"))


def business_feed_replay_job(spark: SparkSession, data_dir: str, output: str | None = None,
                             checkpoint: str | None = None, skip_counts: str | None = None,
                             kafka_servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Replay the business feed as one JSON message per business line, as a stream.

    Messages go to ``topic`` when ``kafka_servers`` is given (at least once), else to the
    folder ``output`` (exactly once); the stream's checkpoint, kept beside ``output`` unless named,
    makes a rerun publish the lines that are new since. Skipped lines per reason are written to ``skip_counts``.
    Returns the messages published to the folder (empty when publishing to a topic).
    """
    root = fresh_path(spark, "business_feed_replay")
    checkpoint = checkpoint or (f"{output.rstrip('/')}-checkpoint" if output else f"{root}/checkpoint")
    output = output or f"{root}/messages"
    feed = read_table_stream(spark, data_dir, "business_feed")
    messages = fd.replay_messages(feed)
    if kafka_servers:
        query = start_topic_sink(messages, kafka_servers, topic, checkpoint, available_now=True)
    else:
        query = start_folder_sink(messages, output, checkpoint, fmt="text")
    query.awaitTermination()
    write_table(fd.skipped_lines(read_table(spark, data_dir, "business_feed")), skip_counts or f"{root}/skipped")
    if kafka_servers:
        return spark.createDataFrame([], "value string")
    return spark.read.text(output)


def serving_tables_publish(spark: SparkSession, data_dir: str, url: str, properties: dict | None = None) -> DataFrame:
    """Write zipcode_income and business_attr to the relational database at ``url`` and read them back.

    Tables are created under those names and must not exist yet. Each partition writes
    in its own transaction. Returns one row per table with the number of rows read back.
    """
    tables = [
        ("zipcode_income", demo.zipcode_income(
            read_table(spark, data_dir, "census_county"), read_table(spark, data_dir, "zip_county"),
            read_table(spark, data_dir, "state_names"))),
        ("business_attr", biz.business_attr(read_table(spark, data_dir, "businesses"))),
    ]
    counts = []
    for name, df in tables:
        write_jdbc(df, url, name, properties)
        counts.append((name, read_jdbc(spark, url, name, properties).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


STREAM_JOBS = {
    "review_decode": "run_decode",
    "review_dedup": "run_dedup",
    "review_stream_scoring": "run_scoring",
    "review_sentiment_stream": "run_review_sentiment",
}

JOBS = {
    "zipcode_income": zipcode_income_job,
    "business_attr": business_attr_job,
    "review_ingest": review_ingest_job,
    "business_geo_check": business_geo_check_job,
    "sentiment_training": sentiment_training_job,
    "review_scoring": review_scoring_job,
    "location_rank": location_rank_job,
    "location_search": location_search_job,
    "location_rank_history": location_rank_history_job,
    "sentiment_drift": sentiment_drift_job,
    "score_weights": score_weights_job,
    "unserved_locations": unserved_locations_job,
    "shared_customers": shared_customers_job,
    "customer_reach": customer_reach_job,
    "postal_code_repair": postal_code_repair_job,
    "review_merge": review_merge_job,
    "sentiment_tuning": sentiment_tuning_job,
    "business_feed_replay": business_feed_replay_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one sitescope job.")
    parser.add_argument("job", choices=sorted(JOBS) + sorted(STREAM_JOBS))
    parser.add_argument("--data", required=True, help="folder of input tables (<table>.parquet)")
    parser.add_argument("--output", help="new folder for the job's table (streams: for output, quarantine, checkpoint)")
    parser.add_argument("--model", help="sentiment model path")
    parser.add_argument("--seed", type=int, default=rv.DEFAULT_SEED)
    parser.add_argument("--business-sentiment", help="business_sentiment table of the scoring job (location_rank)")
    parser.add_argument("--zipcode-income", help="zipcode_income table of the income job (location_rank)")
    parser.add_argument("--business-attr", help="business_attr table (location_search)")
    parser.add_argument("--business-rank", help="business_rank table (location_search, score_weights)")
    parser.add_argument("--score-weights", help="table of learned weights (location_rank)")
    parser.add_argument("--keep-running", action="store_true", help="streams: keep consuming new input")
    parser.add_argument("--checkpoint-dir", help="shared folder, used when spark.checkpoint.dir is unset")
    parser.add_argument("--checkpoint", help="stream checkpoint (business_feed_replay); beside --output by default")
    parser.add_argument("--state", help="folder kept between runs, so that only new messages are read (sentiment_drift, review_merge)")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(f"sitescope-{args.job}", master=args.master)
    if args.checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.job in STREAM_JOBS:
        from sitescope.streaming import jobs as stream_jobs

        root = args.output or fresh_path(spark, args.job)
        paths = stream_jobs.StreamPaths(f"{root}/output", f"{root}/quarantine", f"{root}/checkpoint")
        run = getattr(stream_jobs, STREAM_JOBS[args.job])
        extra = {}
        if args.job not in ("review_decode", "review_dedup"):
            extra["model_path"] = args.model or saved_model(spark, args.data, args.seed)[1]
        queries = run(spark, args.data, paths=paths, available_now=not args.keep_running, **extra)
        if args.keep_running:
            spark.streams.awaitAnyTermination()
            for q in queries:
                q.stop()
                if q.exception():
                    raise q.exception()
        print(json.dumps({"job": args.job, "output": paths.output, "quarantine": paths.quarantine}))
        return
    kwargs = {"output": args.output}
    if args.job in ("sentiment_training", "sentiment_tuning"):
        kwargs.update(seed=args.seed, model_path=args.model)
    elif args.job == "review_scoring":
        kwargs.update(model_path=args.model)
    elif args.job == "location_rank":
        kwargs.update(business_sentiment=args.business_sentiment, zipcode_income=args.zipcode_income, score_weights=args.score_weights)
    elif args.job == "score_weights":
        kwargs.update(business_rank_table=args.business_rank)
    elif args.job == "location_search":
        kwargs.update(business_attr=args.business_attr, business_rank_table=args.business_rank)
    elif args.job == "sentiment_drift":
        kwargs.update(model_path=args.model, state=args.state)
    elif args.job == "review_merge":
        kwargs.update(state=args.state)
    elif args.job == "business_feed_replay":
        kwargs.update(checkpoint=args.checkpoint)
    result = JOBS[args.job](spark, args.data, **kwargs)
    print(json.dumps({"job": args.job, "rows": result.count()}))


if __name__ == "__main__":
    main()
