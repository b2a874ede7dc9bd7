-- Waypoint elevation against the grid cell at its position.
SELECT w.ID, w.ele, c.elevation AS grid_elevation, w.ele - c.elevation AS difference
FROM waypoints w LEFT JOIN elevation_cells c
  ON c.cell_x = CAST(floor((w.lon + 102.3) / 0.01) AS BIGINT)
 AND c.cell_y = CAST(floor((w.lat - 19.7) / 0.01) AS BIGINT)
