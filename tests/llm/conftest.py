import pytest

from tablewright.llm.corpus_counts import BLOCK_SETTING, FAN_IN_SETTING
from tablewright.runtime import BROADCAST_SETTING


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that splits a tiny corpus into many blocks, counts them in groups and saturates its Bloom filters."""
    session = spark.newSession()
    session.conf.set(BLOCK_SETTING, "30000")
    session.conf.set(FAN_IN_SETTING, "3")
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    return session


@pytest.fixture(params=["roomy", "cramped"])
def any_spark(request, spark, cramped_spark):
    return spark if request.param == "roomy" else cramped_spark
