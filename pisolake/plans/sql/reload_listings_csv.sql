-- Nothing is lost on the way through CSV.
SELECT * FROM propiedades
