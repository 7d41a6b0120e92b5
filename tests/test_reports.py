"""Test reports on small inputs with hand-computed expected results."""

from atalaya.plans import reports
from tests.compare import collect_sorted_rows
from tests.made_up import make_incident, write_inputs


def test_municipality_ranking_groups_by_code_only(spark, tmp_path):
    rows = [
        *[make_incident(cod_depto=None)] * 3,
        *[make_incident(cantidad=2)] * 2,
        make_incident(municipio="ALFA NUEVA", cantidad=5),
        make_incident(cod_depto=None, cod_muni="08001", municipio="GAMMA", cantidad=12),
        make_incident(cod_muni=None, cantidad=99),
        make_incident(None, cantidad=99),
    ]
    ranked_df = reports.top_municipalities_by_code(
        spark, write_inputs(tmp_path, incidents=rows)
    )
    assert collect_sorted_rows(ranked_df) == [
        (1, "05", "05001", "NORTE", "ALFA", 12, 8),
        (2, None, "08001", "NORTE", "GAMMA", 12, 0),
    ]
