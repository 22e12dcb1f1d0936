-- The state plane in closed form: its cone constant and arcs in feet, then the series that leads
-- from conformal to geodetic latitude on its ellipsoid.
WITH polar AS (
    SELECT DISTINCT xcoord AS x, ycoord AS y, 0.6540820912037961::DOUBLE AS cone,
           xcoord - 984250e0 AS east, 24483337.84799957::DOUBLE - ycoord AS south,
           0.006694380022900787::DOUBLE AS e2
    FROM tax_lots WHERE xcoord IS NOT NULL AND ycoord IS NOT NULL
), conformal AS (
    SELECT *, pi() / 2 - 2 * atan(pow(sqrt(east ^ 2 + south ^ 2) / 40312362.33810766, 1 / cone)) AS chi
    FROM polar
)
SELECT x, y, degrees(atan2(east, south) / cone) - 74 AS lon,
       degrees(chi + (e2 / 2 + 5 * e2 ^ 2 / 24 + e2 ^ 3 / 12 + 13 * e2 ^ 4 / 360) * sin(2 * chi)
                   + (7 * e2 ^ 2 / 48 + 29 * e2 ^ 3 / 240 + 811 * e2 ^ 4 / 11520) * sin(4 * chi)
                   + (7 * e2 ^ 3 / 120 + 81 * e2 ^ 4 / 1120) * sin(6 * chi)
                   + 4279 * e2 ^ 4 / 161280 * sin(8 * chi)) AS lat
FROM conformal
