SELECT * FROM country_edition
