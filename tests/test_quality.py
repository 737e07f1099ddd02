from loginpulse.operators import topics
from tests.helpers import envelope_df

STATES = ["CA", "TX", "NY"]


def _states(spark):
    return spark.createDataFrame([(s, s) for s in STATES], "locale string, state_name string")


def test_display_lines(spark):
    df = envelope_df(spark, ['{"a":1}', None], keys=[None, "k1"], topic="logins.stats", partition=2)
    lines = [r.line for r in topics.display_lines(df).collect()]
    assert lines == ['logins.stats:2:0: key=None value={"a":1}', "logins.stats:2:1: key=k1 value=None"]
