"""Defaults for forecasting in Kenya, used when no county list or centroid table is provided."""

# The five counties whose maize price is forecast.
FORECAST_COUNTIES = ("Kiambu", "Kirinyaga", "Mombasa", "Nairobi", "Uasin-Gishu")

# Approximate centroids of the 47 counties: name, latitude and longitude in degrees.
COUNTY_CENTROIDS = (
    ("Baringo", 0.469, 35.990),
    ("Bomet", -0.801, 35.342),
    ("Bungoma", 0.569, 34.564),
    ("Busia", 0.434, 34.124),
    ("Elgeyo-Marakwet", 1.046, 35.363),
    ("Embu", -0.531, 37.456),
    ("Garissa", -0.453, 39.654),
    ("Homa Bay", -0.495, 34.639),
    ("Isiolo", 0.352, 38.570),
    ("Kajiado", -2.098, 36.789),
    ("Kakamega", 0.307, 34.751),
    ("Kericho", -0.377, 35.279),
    ("Kiambu", -1.030, 36.868),
    ("Kilifi", -3.510, 39.800),
    ("Kirinyaga", -0.498, 37.318),
    ("Kisii", -0.681, 34.778),
    ("Kisumu", -0.091, 34.761),
    ("Kitui", -1.366, 38.015),
    ("Kwale", -4.175, 39.458),
    ("Laikipia", 0.421, 36.787),
    ("Lamu", -2.162, 40.902),
    ("Machakos", -1.517, 37.263),
    ("Makueni", -2.247, 37.892),
    ("Mandera", 3.937, 41.847),
    ("Marsabit", 3.544, 37.998),
    ("Meru", 0.355, 37.655),
    ("Migori", -1.064, 34.473),
    ("Mombasa", -4.043, 39.668),
    ("Murang'a", -0.783, 36.605),
    ("Nairobi", -1.286, 36.816),
    ("Nakuru", -0.303, 36.188),
    ("Nandi", 0.205, 35.117),
    ("Narok", -1.145, 35.860),
    ("Nyamira", -0.566, 34.935),
    ("Nyandarua", -0.258, 36.574),
    ("Nyeri", -0.419, 36.947),
    ("Samburu", 0.993, 37.537),
    ("Siaya", -0.133, 34.266),
    ("Taita-Taveta", -3.316, 37.757),
    ("Tana River", -1.845, 39.507),
    ("Tharaka-Nithi", -0.283, 37.908),
    ("Trans Nzoia", 1.010, 35.021),
    ("Turkana", 3.118, 35.587),
    ("Uasin-Gishu", 0.539, 35.283),
    ("Vihiga", 0.023, 34.729),
    ("Wajir", 1.748, 40.060),
    ("West Pokot", 1.532, 35.162),
)
