-- uses: latest_bars
SELECT * FROM latest_bars WHERE bar_no <= 20
