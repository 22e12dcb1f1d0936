SELECT * FROM released_lots
