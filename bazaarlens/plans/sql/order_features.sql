SELECT *
FROM model_features
