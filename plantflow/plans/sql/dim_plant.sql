SELECT * FROM plant_dimension
