"""Field work planning and gatherings reported twice, on small made-up stores."""

import datetime as dt
import math
import random

import pytest

from encinar.functions.geo import haversine_py
from encinar.operators.near_pairs import near_pairs
from encinar.plans import habitats as H

LAYER = "geometry array<array<array<array<double>>>>"
TAXA = ("ID_SP string, status string, genero string, specificEpithet string, Limite_altitudinal_min string, "
        "Limite_altitudinal_max string, accepted_id string")
SPECIMENS = ("gbifID long, ID_SP string, basisOfRecord string, year string, month string, day string, "
             "decimalLongitude string, decimalLatitude string, elevation_y string")
LITERATURE = ("record_id long, genero string, specificEpithet string, epiteto_aceptado string, FECHA_DE_REGISTRO string, "
              "LONGITUD string, LATITUD string")
OBSERVATIONS = "id long, updated_at long, scientific_name string, observed_on date, longitude double, latitude double"


def mercator(lon, lat):
    return [6378137 * math.radians(lon), 6378137 * math.asinh(math.tan(math.radians(lat)))]


def box(lon1, lat1, lon2, lat2):
    return [[[mercator(*p) for p in ((lon1, lat1), (lon2, lat1), (lon2, lat2), (lon1, lat2), (lon1, lat1))]]]


def km2(lon1, lat1, lon2, lat2):
    height = math.sin(math.radians(lat2)) - math.sin(math.radians(lat1))
    return 6371.0088 ** 2 * math.radians(lon2 - lon1) * height


@pytest.fixture()
def store(spark, scratch):
    """Two municipalities with forest in the middle; one taxon has two rows, one lacks a limit."""
    def save(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    save("boundaries", f"feature_id long, name string, {LAYER}",
         [(1, "West", box(-102.3, 19.7, -102.2, 19.8)), (2, "East", box(-102.2, 19.7, -102.1, 19.8)),
          (3, "Far", box(-101.0, 19.7, -100.9, 19.8))])
    save("land_cover", f"feature_id long, formacion string, {LAYER}",
         [(1, "Bosques", box(-102.25, 19.7, -102.15, 19.75)), (2, "Bosques", box(-102.22, 19.7, -102.15, 19.75)),
          (3, "Matorral", box(-102.3, 19.7, -102.1, 19.8))])
    save("elevation_cells", "cell_x long, cell_y long, elevation double",
         [(x, y, None if x == 7 else 2000.0 + 10 * x) for x in range(25) for y in range(10)])
    save("taxa", TAXA, [("1", "ACCEPTED", "Quercus", "una", "2050", "2060", None), ("2", "ACCEPTED", "Quercus", "una", "2060", "1e12", None),
                        ("3", "ACCEPTED", "Quercus", "otra", "s/d", "9000", None), ("4", "SYNONYM", "Quercus", "vieja", "0", "9000", "1"),
                        ("5", "ACCEPTED", "Quercus", "eduardi", "0", "2080", None)])
    save("specimens", SPECIMENS, [
        (1, " 1", "PRESERVED_SPECIMEN", "2020", "2", "29", "-102.245", "19.705", None),
        (1, " 1", "PRESERVED_SPECIMEN", "2020", "2", "29", "-102.245", "19.705", None),
        (2, "5", "PRESERVED_SPECIMEN", "2021", "2", "29", "-102.245", "19.705", None),
        (3, "5", "PRESERVED_SPECIMEN", "2021", "03", "1", "-102.205", "19.705", None),
        (4, "5", None, "2021", "3", "1", "-102.205", "19.705", None), (5, None, "PRESERVED_SPECIMEN", None, None, None, None, "x", None)])
    save("literature", LITERATURE, [
        (1, "Quercus", "vieja", "una", "29/2/2020", "-102.245", "19.711"), (2, "Q.", "eduardii", None, "1/3/2021", "-102.205", "19.699"),
        (3, "Quercus", "una", None, "2020", "-102.245", "19.705"), (4, "Quercus", None, None, None, None, None)])
    save("observations", OBSERVATIONS, [
        (1, 1, "Quercus otra", dt.date(2020, 2, 29), -102.245, 19.705), (1, 2, "Quercus una", dt.date(2020, 2, 29), -102.245, 19.705),
        (2, 1, "Quercus una", dt.date(2020, 2, 29), -102.245, 19.725), (3, 1, None, None, None, None)])
    return scratch


def test_near_pairs_match_all_pairs_everywhere_on_the_globe(spark):
    rng = random.Random(3)
    spots = [(0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (-90.0, 10.0), (20.0, -101.0), (60.0, 179.999)]
    points = [(rng.choice(["a", "b", None]), max(-90.0, min(90.0, lat + rng.uniform(-0.02, 0.02))), lon + rng.uniform(-0.02, 0.02))
              for _ in range(100) for lat, lon in spots]
    points = [(i, k, lat, (lon + 180) % 360 - 180) for i, (k, lat, lon) in enumerate(points)]
    table = spark.createDataFrame(points, "id long, k string, lat double, lon double")
    left, right = table.filter("id % 2 = 0"), table.filter("id % 2 = 1")
    found = [(r.left.id, r.right.id) for r in near_pairs(left, right, ["k"], 1000.0).collect()]
    expected = {(a[0], b[0]) for a in points[::2] for b in points[1::2]
                if a[1] and a[1] == b[1] and haversine_py(a[2], a[3], b[2], b[3]) <= 1000}
    assert len(found) == len(set(found))
    assert set(found) == expected
    assert len(expected) > 200


def test_forest_by_municipality(spark, store):
    found = {r.feature_id: tuple(r)[1:] for r in H.forest_by_municipality(spark, store).collect()}
    whole = km2(-102.3, 19.7, -102.2, 19.8)
    # Records in western forest: specimens 1, 2, 3 and 4, literature 1 and 3, observations 1 and 2.
    assert found == {1: ("West", pytest.approx(whole), pytest.approx(km2(-102.25, 19.7, -102.2, 19.75)), 8),
                     2: ("East", pytest.approx(whole), pytest.approx(km2(-102.2, 19.7, -102.15, 19.75)), 0),
                     3: ("Far", pytest.approx(whole), 0.0, 0)}


def test_potential_habitat(spark, store):
    found = {(r.specificEpithet, r.MUNICIPIO): (r.n_cells, r.n_recorded) for r in H.potential_habitat(spark, store).collect()}
    # Forest covers columns 5 to 14 and rows 0 to 4; column 7 has no elevation.
    assert found == {("una", "West"): (20, 3), ("una", "East"): (25, 0), ("eduardi", "West"): (15, 1)}
