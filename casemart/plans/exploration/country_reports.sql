SELECT * FROM observations WHERE country = 'Velmorra'
