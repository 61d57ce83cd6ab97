avg((label = prediction)::INT)
