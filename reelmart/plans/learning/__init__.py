"""Train models on labelled rows to impute missing genders, genres and ratings."""
