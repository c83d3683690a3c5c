"""Jobs compute from the raw tables of their folder each time they are called."""

from checkoutlens.plans import jobs


def test_calls_give_the_same_rows_from_stages_of_their_own(spark, small_dir):
    first, again = jobs.build_fact_sessions(spark, small_dir), jobs.build_fact_sessions(spark, small_dir)
    assert set(first.inputFiles()).isdisjoint(again.inputFiles())
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
