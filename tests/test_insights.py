"""Spending questions on small tables with known answers."""

import pytest

from claimlens.operators import insights


def test_unusual_spending_is_beyond_the_quartiles(spark):
    fees = [(f"a{i}", "I10", fee) for i, fee in enumerate(["1", "2", "3", "4", "100"])]
    fees += [(f"b{i}", "J18", "250.5") for i in range(40)] + [("b-", "J18", "-3"), ("b+", "J18", "250.5001"), ("c", "K35", "9")]
    given = spark.createDataFrame(fees, "HosRegisterCode string, DiseaseCode string, drugFee string")
    given = given.withColumn("drugFee", given.drugFee.cast("decimal(18,4)"))
    found = {r.HosRegisterCode: [float(r[c]) for c in ("q1", "q3", "upperLimit", "peers")]
             for r in insights.unusual_drug_spending(given).collect()}
    assert found == {"a4": [2, 4, 7, 5], "b+": [250.5, 250.5, 250.5, 42]}


def test_effects_add_up_to_the_change(spark):
    lines = [("17", "x", 2017, 10, 50), ("17", "x", 2018, 12, 72), ("1", "x", 2018, 5, 5), ("17", "0", 2018, 5, 5)]
    given = spark.createDataFrame(lines, "PersonalType string, DrugName string, DT int, Count int, FeeSum int")
    found = insights.drug_spending_drivers(given).orderBy("year").collect()
    assert [tuple(r)[1:] for r in found] == [
        (2017, 10, 50, 5.0, None, None), (2018, 12, 72, 6.0, 10.0, 12.0), (2019, 0, 0, None, None, None)]


@pytest.mark.parametrize("yearly, expected", [
    ({2017: 5, 2018: 9, 2019: 9}, 9.0),  # repeating last year was right
    ({2017: 4, 2018: 8, 2019: 6}, 7.0),  # the mean of two years was right
])
def test_forecast_uses_the_blend_that_did_best(spark, yearly, expected):
    rows = [("17", year, f"{year}-{month:02d}-03", fee) for year, fee in yearly.items() for month in range(1, 13)]
    rows += [("17", 2019, "0", 1000), ("17", 2016, "2016-01-01", 1000)]
    given = spark.createDataFrame(rows, "PersonalType string, DT int, RegisterDate string, RealComp int")
    found = insights.spending_forecast(given).collect()
    assert sorted(r.month for r in found) == list(range(1, 13))
    assert {(r.personalType, r.year, r.forecast, r.model_error) for r in found} == {(0, 2020, expected, 0.0)}
    assert {r.naive_error for r in found} == {abs(yearly[2019] - yearly[2018])}


def test_forecast_of_an_empty_table_is_empty(spark):
    given = spark.createDataFrame([], "PersonalType string, DT int, RegisterDate string, RealComp int")
    assert insights.spending_forecast(given).count() == 0


def test_drug_forecast_knows_nothing_of_the_predicted_year(spark):
    rows = [("x", 2017, 0, 10), ("x", 2018, 0, 30), ("y", 2017, 0, 10), ("y", 2018, 0, 10), ("x", 2018, 1, 99), ("z", 2019, 0, 4)]
    predict = lambda more: {r.drugName: r for r in insights.drug_use_forecast(insights.yearly_drug_use(
        spark.createDataFrame(rows + more, "drugName string, year int, type int, sum bigint"))).collect()}
    found, other = predict([]), predict([("z", 2019, 0, 900), ("y", 2019, 0, 7)])
    assert {d: r.backtest for d, r in found.items()} == {"x": 25.0, "y": 15.0, "z": 0.0} == {d: r.backtest for d, r in other.items()}
    assert found["z"].forecast == 2.0 and found["x"].quantity_2018 == 30
    empty = spark.createDataFrame([], "drugName string, year int, type int, sum bigint")
    assert insights.drug_use_forecast(insights.yearly_drug_use(empty)).count() == 0
