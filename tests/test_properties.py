"""Property tests: each example is a batch of generated cases run as one Spark job."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loginpulse.functions import utf8_text

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# random byte strings stand in for corrupted message values; they are made up for the test
byte_strings = st.lists(st.binary(max_size=24), min_size=1, max_size=200)


@SETTINGS
@given(samples=byte_strings)
def test_utf8_text_equals_python_replacement_decoding(spark, samples):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(samples)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", utf8_text("b").alias("t")).collect()}
    assert got == {i: b.decode("utf-8", "replace") for i, b in enumerate(samples)}


cases = st.lists(
    st.tuples(
        st.integers(min_value=-(2**40), max_value=2**40),
        st.integers(min_value=1, max_value=10_000),
        st.one_of(st.none(), st.text(max_size=9)),
    ),
    min_size=1,
    max_size=200,
)
