"""End-to-end query tests on synthetic tables small enough to verify by hand."""

from datetime import date

from tests.support import collect_sorted_tuples, make_visit_records, write_parquet
from venuecast.plans import features, profiling
from venuecast.sources.tables import INPUT_TABLES


def write_input_tables(path, **tables):
    for name, records in tables.items():
        write_parquet(path / f"{name}.parquet", records, INPUT_TABLES[name])
    return str(path)


def test_dataset_summary_counts_columns_not_values(spark, tmp_path):
    overrides = [
        *[{}] * 8,
        {"monto": 900.0},
        {"monto": -900.0},
        {"edad": float("nan")},
        {"rol": None, "edad": None},
    ]
    data_dir = write_input_tables(tmp_path, visit_history=make_visit_records(overrides))
    assert collect_sorted_tuples(profiling.dataset_summary(spark, data_dir)) == [
        (12, 21, 2, 1)
    ]


def test_top_and_bottom_rankings_break_ties_by_value(spark, tmp_path):
    cities = "AAAABBBCCCDDEFG"
    data_dir = write_input_tables(
        tmp_path, visit_history=make_visit_records({"ciudad": city} for city in cities)
    )
    actual_rows = collect_sorted_tuples(profiling.busiest_and_quietest(spark, data_dir))
    assert [row[1:] for row in actual_rows if row[0] == "ciudad"] == [
        (direction, rank, city, cities.count(city))
        for direction, ranked_cities in [("least", "EFGDB"), ("most", "ABCDE")]
        for rank, city in enumerate(ranked_cities, start=1)
    ]
    assert [row[1:] for row in actual_rows if row[0] == "cadena"] == [
        ("least", 1, "Chain", 15),
        ("most", 1, "Chain", 15),
    ]


def test_features_exclude_payments_dropped_by_cleaning(spark, tmp_path):
    base_payment = {
        **{
            "diaid": "2025-01-05",
            "hora_inicio": "13:00",
            "hora_fin": "14:00",
            "load_date": date(2025, 1, 6),
        },
        **{"especialidad": "grill", "localizacion_externa": "local", "monto": "9.5"},
        **dict.fromkeys(["neteo_mensual", "neteo_diario"], 0.0),
    }
    base_member = dict.fromkeys(
        [
            "estado_civil",
            "genero",
            "rol",
            "segmento_comercial",
            "ciudad",
            "zona",
            "region",
        ],
        "same",
    )
    # Member 3 is a tenure outlier, member 9 is unknown, and establishment 4 has too few payments.
    n_payments = {
        ("1", "1"): 15,
        ("1", "2"): 5,
        ("2", "1"): 2,
        ("2", "3"): 8,
        ("2", "4"): 6,
        ("3", "1"): 4,
    }
    payment_keys = [
        *(pair for pair, n in n_payments.items() for _ in range(n)),
        ("9", "1"),
    ]
    data_dir = write_input_tables(
        tmp_path,
        raw_transactions=[
            {
                **base_payment,
                "txn_id": txn_id,
                "id_persona": member_id,
                "id_establecimiento": establishment_id,
            }
            for txn_id, (member_id, establishment_id) in enumerate(payment_keys)
        ],
        raw_members=[
            {
                **base_member,
                "id_persona": member_id,
                "edad": 30.0,
                "antiguedad_socio_unico": tenure,
            }
            for member_id, tenure in [("1", 2.0), ("2", 8.0), ("3", 90.0)]
        ],
        raw_establishments=[
            {
                "id_establecimiento": establishment_id,
                "cadena": "chain",
                "establecimiento": name,
            }
            for establishment_id, name in [
                ("1", "EL SOL"),
                ("2", "el soll"),
                ("3", "luna"),
                ("4", "rare"),
            ]
        ],
        alias_lines=[{"line_no": 1, "line": "el soll:el sol"}],
    )
    features_df = features.featurize_raw_extracts(spark, data_dir).selectExpr(
        "id_persona",
        "lower(establecimiento) AS name",
        "user_establishment_freq",
        "establishment_popularity",
        "city_popularity",
        "antiguedad_normalizada",
        "establecimiento_encoded",
    )
    assert collect_sorted_tuples(features_df.groupBy(features_df.columns).count()) == [
        (1, "el sol", 20, 22, 30, 0.25, 0, 20),
        (2, "el sol", 2, 22, 30, 1.0, 0, 2),
        (2, "luna", 8, 8, 30, 1.0, 1, 8),
    ]
