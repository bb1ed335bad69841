"""Jobs run from the command line, and publishing to Kafka."""

import pytest
from pyspark.sql import DataFrameWriter

from tickbars import jobs, schemas
from tickbars.plans.bronze import read_bronze
from tickbars.plans.quotes import decode_published, publish_quotes
from tickbars.streaming.ticks import read_moving_average_csv

# Made-up polls: (ticker, body).
POLLS = [("AAA", '{"c": 10.5, "t": 1741012200}'), ("AAA", '{"c": 11.5, "t": 1741012800}'), ("BBB", '{"error": "quota"}'),
         ("BBB", '{"c": 3, "t": 1741012260}'), ("BBB", None)]


@pytest.fixture
def responses(spark):
    return spark.createDataFrame([(i, t, None, 200, body) for i, (t, body) in enumerate(POLLS)], schemas.QUOTE_RESPONSES)


@pytest.mark.parametrize("checkpoint", [[], ["--checkpoint"]])
def test_quotes_become_averages(spark, tmp_path, responses, checkpoint):
    landing, log_dir, out = (str(tmp_path / n) for n in ("quotes", "log", "averages"))
    responses.write.parquet(landing)
    jobs.main(["publish", landing, log_dir, *checkpoint, *[str(tmp_path / "sent") for _ in checkpoint]])
    assert sorted(tuple(r)[:2] for r in decode_published(spark, log_dir).collect()) == [("AAA", 10.5), ("AAA", 11.5), ("BBB", 3.0)]
    jobs.main(["average", log_dir, out, str(tmp_path / "position")])
    averages = read_moving_average_csv(spark, out).collect()
    assert {r.symbol for r in averages} == {"AAA", "BBB"} and all(r.avg_price in (10.5, 3.0) for r in averages)


def test_failed_quotes_are_counted(spark, tmp_path, responses):
    assert publish_quotes(responses, str(tmp_path / "log")) == 2
    assert publish_quotes(responses.limit(0), str(tmp_path / "none")) == 0


def test_kafka_settings_reach_the_connector(spark, tmp_path, responses, monkeypatch):
    responses.write.parquet(str(tmp_path / "quotes"))
    seen = {}
    plain_format, plain_option, plain_save = DataFrameWriter.format, DataFrameWriter.option, DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: (seen.update(format=name), plain_format(self, "noop"))[1])
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: (seen.update({key: value}), plain_option(self, key, value))[1])
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: (seen.update(topics=self._df.select("topic").distinct().collect()),
                                                               plain_save(self.mode("overwrite")))[1])
    jobs.main(["publish", str(tmp_path / "quotes"), "kafka:prices", "--option", "kafka.bootstrap.servers=broker:9092",
               "--option", "kafka.security.protocol=SASL_SSL"])
    assert seen == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SASL_SSL",
                    "topics": [("prices",)]}


def test_settings_need_a_name_and_a_value():
    with pytest.raises(SystemExit):
        jobs.parser().parse_args(["publish", "in", "log", "--option", "kafka.bootstrap.servers"])
