"""Test type casting, dimension joins, alias resolution and filtering. All dirty rows here are synthetic."""

from datetime import date, datetime

import pytest

from tests.support import column, table, collect_sorted_tuples, make_visits_df
from venuecast import schemas
from venuecast.core.staging import materialize, create_local_df
from venuecast.operators import extracts, filtering, names
from venuecast.operators.cleaning import TransactionCleaner
from venuecast.sources.tables import read_alias_lines

DEFAULT_PAYMENT = {
    "diaid": "2025-01-05",
    "id_persona": "1",
    "id_establecimiento": "1",
    "especialidad": "GRILL",
    "hora_inicio": "23:30",
    "hora_fin": "0:15:00",
    "localizacion_externa": "",
    "monto": "9.5",
    "load_date": date(2025, 1, 6),
}


def make_payments_df(spark, overrides):
    records = [
        {"txn_id": txn_id, **DEFAULT_PAYMENT, **override}
        for txn_id, override in enumerate(overrides, start=1)
    ]
    return table(spark, records, schemas.LOADED_TRANSACTIONS)


def establishments(spark, *records):
    return create_local_df(
        spark,
        records,
        "id_establecimiento string, cadena string, establecimiento string",
    )


def make_aliases_df(spark, *lines):
    return names.parse_aliases(
        create_local_df(spark, enumerate(lines), "line_no long, line string")
    )


def test_cast_ignores_column_case_and_does_not_roll_over_end_time(spark):
    raw_df = make_payments_df(
        spark, [{"neteo_diario": float("inf")}, {"diaid": "2025-02-30"}]
    )
    typed_df = extracts.cast_transactions(raw_df.toDF(*map(str.upper, raw_df.columns)))
    assert collect_sorted_tuples(
        typed_df, "txn_id", "hora_inicio", "hora_fin", "neteo_diario"
    ) == [
        (1, datetime(2025, 1, 5, 23, 30), datetime(2025, 1, 5, 0, 15), None),
        (2, None, None, None),
    ]


def test_missing_column_raises(spark):
    with pytest.raises(schemas.MissingColumnError, match="monto"):
        extracts.cast_transactions(make_payments_df(spark, []).drop("monto"))


def test_missing_tenure_is_imputed_from_all_member_rows(spark):
    records = [
        {"id_persona": " 1.0", "antiguedad_socio_unico": float("nan")},
        {"id_persona": "junk", "antiguedad_socio_unico": 2.0, "ciudad": "b"},
        {"id_persona": "3", "antiguedad_socio_unico": 5.0, "ciudad": ""},
    ]
    members_df = extracts.prepare_members(table(spark, records, schemas.RAW_MEMBERS))
    assert collect_sorted_tuples(
        members_df, "id_persona", "antiguedad_socio_unico", "ciudad", "zona"
    ) == [
        (None, 2.0, "b", None),
        (1, 3.5, "", None),
        (3, 5.0, "", None),
    ]


def test_every_transaction_is_either_enriched_or_rejected(spark, either_path):
    overrides_by_reason = {
        "bad_member_id": {"id_persona": "77.5", "id_establecimiento": None},
        "unknown_member": {"id_persona": "9"},
        "bad_establishment_id": {"id_establecimiento": "S/N"},
        "unknown_establishment": {"id_establecimiento": "9"},
        "incomplete_establishment": {"id_establecimiento": "2", "especialidad": None},
        "no_specialty": {"especialidad": None, "localizacion_externa": None},
        "no_location": {"localizacion_externa": None},
    }
    raw_df = make_payments_df(
        spark, [*overrides_by_reason.values(), {"monto": "junk", "diaid": None}]
    )
    members_df = table(
        spark,
        [{"id_persona": raw_id} for raw_id in ("1", "001.0", None, "77.5")],
        schemas.RAW_MEMBERS,
    )
    establishments_df = establishments(
        spark,
        ("1", "c", "n"),
        ("1", None, "n"),
        ("2", "c", None),
        ("2", None, "n"),
        (None, "c", "n"),
    )

    rejected_df = extracts.rejected_transactions(raw_df, members_df, establishments_df)
    assert collect_sorted_tuples(rejected_df, "txn_id", "reason") == list(
        enumerate(overrides_by_reason, start=1)
    )
    enriched_df = extracts.Dimensions.from_raw(members_df, establishments_df).extend(
        extracts.cast_transactions(raw_df)
    )
    assert column(enriched_df.select("txn_id")) == [8, 8]


def test_aliases_use_last_definition_and_are_not_transitive(spark):
    aliases_df = make_aliases_df(
        spark, "a:B", "junk", "\ta : b:D ", "b:c", "Zed:never", "gone:", "x:b"
    )
    assert collect_sorted_tuples(aliases_df) == [
        ("Zed", "never"),
        ("a", "b:D"),
        ("b", "c"),
        ("gone", ""),
        ("x", "b"),
    ]
    establishments_df = establishments(
        spark, *(("1", "c", name) for name in ["A", "A", "Zed", "Gone!", "X", None])
    )
    assert collect_sorted_tuples(
        names.canonical_spellings(establishments_df, aliases_df)
    ) == [
        ("A", 2, "a", "b:D", True),
        ("Gone!", 1, "gone", "", True),
        ("X", 1, "x", "b", True),
        ("Zed", 1, "zed", "zed", False),
    ]


def test_reads_aliases_from_text_file(spark, tmp_path):
    path = tmp_path / "aliases.txt"
    path.write_text("caf:Café\r\na:first\n\na:último\n", encoding="utf-8-sig")
    assert collect_sorted_tuples(
        names.parse_aliases(read_alias_lines(spark, str(path)))
    ) == [("a", "último"), ("caf", "Café")]
    with pytest.raises(FileNotFoundError):
        read_alias_lines(spark, str(tmp_path / "absent.txt"))


@pytest.mark.parametrize(
    ("tenures", "cut", "n_left"),
    [([1, 2, 3, 4, 100], 96.16, 4), ([5, 5, 5], 5, 0), ([], None, 0)],
)
def test_outlier_filter_keeps_tenure_strictly_below_percentile(
    spark, tenures, cut, n_left
):
    visits_df = make_visits_df(
        spark, [{"antiguedad_socio_unico": tenure} for tenure in tenures]
    )
    outlier_filter = filtering.OutlierFilter.fit(
        materialize(filtering.count_combinations(visits_df, [extracts.TENURE_COLUMN])),
        min_rows={},
    )
    assert outlier_filter.tenure_cut == pytest.approx(cut)
    assert outlier_filter.apply(visits_df).count() == n_left


def test_cleaner_counts_names_after_alias_resolution(spark, either_path):
    member_rows = [("1", 1.9, "ALBA"), ("2", 1.0, "Hamlet"), ("3", 50.0, "alba")]
    records = [
        dict(zip(("id_persona", extracts.TENURE_COLUMN, "ciudad"), row, strict=True))
        for row in member_rows
    ]
    establishments_df = establishments(
        spark,
        ("1", "BIG", "Main"),
        ("2", "big", "Mian!"),
        ("3", "Big", "Rare"),
        ("4", "Tiny", "Main"),
    )
    counts = {
        ("1", "1"): 20,
        ("1", "2"): 2,
        ("1", "3"): 6,
        ("1", "4"): 6,
        ("2", "1"): 25,
        ("3", "1"): 1,
        ("9", "1"): 1,
    }
    raw_df = make_payments_df(
        spark,
        [
            {"id_persona": member_id, "id_establecimiento": establishment_id}
            for (member_id, establishment_id), n in counts.items()
            for _ in range(n)
        ],
    )
    cleaner = TransactionCleaner(
        raw_df,
        table(spark, records, schemas.RAW_MEMBERS),
        establishments_df,
        make_aliases_df(spark, "mian:main"),
    )

    assert list(cleaner.row_counts().values()) == [61, 60, 60, 60, 59, 34, 28, 22]
    actual = collect_sorted_tuples(
        cleaner.clean_rows(),
        "establecimiento",
        "cadena",
        "especialidad",
        "genero",
        "rol",
        extracts.TENURE_COLUMN,
    )
    assert actual == [("main", "Big", "Grill", "None", "none", 1)] * 22
