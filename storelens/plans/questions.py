"""Jobs over the chat log: question cleaning, tagging, entity and value matching, intent models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import answers, intent, questions
from storelens.session import job_output_dir
from storelens.sources.tables import chat_turns, intent_examples, order_lines, raw_order_lines


def _columns(spark: SparkSession, tables_dir: str) -> list[str]:
    return raw_order_lines(spark, tables_dir).columns


def clean_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.clean_questions(chat_turns(spark, tables_dir))


def tag_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.tag_questions(chat_turns(spark, tables_dir), _columns(spark, tables_dir))


def flag_chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.flag_chat_messages(chat_turns(spark, tables_dir), _columns(spark, tables_dir))


def match_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.match_columns(chat_turns(spark, tables_dir), _columns(spark, tables_dir))


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.extract_entities(chat_turns(spark, tables_dir),
                                      raw_order_lines(spark, tables_dir).select("product_name"))


def match_dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.match_dimension_values(chat_turns(spark, tables_dir), order_lines(spark, tables_dir),
                                            _columns(spark, tables_dir))


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.answer_questions(chat_turns(spark, tables_dir), order_lines(spark, tables_dir), _columns(spark, tables_dir))


def question_topics_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.question_topics_by_month(chat_turns(spark, tables_dir), _columns(spark, tables_dir))


def _train_and_score(spark: SparkSession, tables_dir: str, label_set: str, pipeline, name: str,
                     output_dir: str | None) -> DataFrame:
    """Fit on the training split, keep the model, label every user turn, return held-out predictions."""
    out = output_dir or job_output_dir(spark, name)
    training, held_out = intent.split_examples(intent_examples(spark, tables_dir), label_set)
    model = intent.fit(pipeline, training)
    model.write().overwrite().save(f"{out}/model")
    users = questions.user_questions(chat_turns(spark, tables_dir)).select("conv_id", "turn", "text")
    (intent.predict(model, users).select("conv_id", "turn", F.col("predicted").alias("intent"), "probability")
     .write.mode("overwrite").parquet(f"{out}/chat_intents"))
    return intent.predict(model, held_out).select("example_id", "intent", "predicted", "probability")


def classify_intent_nb(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return _train_and_score(spark, tables_dir, intent.FIVE_CLASS, intent.naive_bayes_pipeline(),
                            "intent_naive_bayes", output_dir).drop("probability")


def classify_intent_lr(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return _train_and_score(spark, tables_dir, intent.FOUR_CLASS, intent.logistic_pipeline(),
                            "intent_logistic", output_dir)
