SELECT *
FROM time_features
