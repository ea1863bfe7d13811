-- uses: menu_picks
SELECT * FROM menu_picks
