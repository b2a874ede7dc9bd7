-- Border layer reprojected from Spherical Mercator metres to degrees.
SELECT feature_id, name, 4326 AS srid,
  list_transform(geometry, lambda poly: list_transform(poly, lambda ring: list_transform(ring,
    lambda v: [degrees(v[1] / 6378137.0), degrees(atan(sinh(v[2] / 6378137.0)))]))) AS geometry_deg
FROM boundaries
