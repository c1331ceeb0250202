SELECT * FROM observations WHERE confirmed <> 0 OR deaths <> 0 OR active <> 0
