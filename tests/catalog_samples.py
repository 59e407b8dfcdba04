"""Small catalogs written for the tests. Titles and ids are made up."""

GOLDEN_LINES = [
    "movieId,title,genres",
    "1,Harbor Lights (1995),Adventure|Comedy",
    '2,"Long Harbor, The (1995)",Drama|Romance',
    "3,Night of the Harbor (2001),COMEDY|Drama",
    '4,"Say ""Night"", Again (2001)",Drama',
    "5,Don't Look (1987),(no genres listed)",
    "6,Night Shift,Sci-Fi",
]

GOLDEN_GENRES = {"(no genres listed)": 1, "adventure": 1, "comedy": 2, "drama": 3, "romance": 1, "sci-fi": 1}
GOLDEN_YEARS = {0: 1, 1987: 1, 1995: 2, 2001: 2}
GOLDEN_WORDS = {"again": 1, "dont": 1, "harbor": 3, "lights": 1, "long": 1, "look": 1, "night": 3, "shift": 1}

# (line, title, year, lowercased genres, counted words): each line exercises
# one parsing rule — extra fields, quoted commas and genres, positional years,
# repeated or unspaced year markers, empty genre items, tokenizing.
EDGE_LINES = [
    ("+1,Up (2009),Drama,extra", "Up", 2009, ["drama"], []),
    ("2,,Drama", "", 0, ["drama"], []),
    ('3,Odd "x, y" Pair (2001),Drama', "Odd x, y Pair", 2001, ["drama"], ["pair"]),
    ('4,Up (2009),"Drama|War"', "Up", 2009, ['"drama', 'war"'], []),
    ("5,Runner 2049,Drama", "Runner 2049", 0, ["drama"], ["runner", "2049"]),
    ("6,Room 12345,Drama", "Room 12345", 1234, ["drama"], ["room", "12345"]),
    ("7,Late Show (1995) ,Drama", "Late Show (1995) ", 0, ["drama"], ["late", "show", "1995"]),
    ("8,Towers (1975-1979),Drama", "Towers (1975-1979)", 1979, ["drama"], ["towers", "19751979"]),
    ("9,1984,Drama", "1984", 0, ["drama"], ["1984"]),
    ("10,Cold (-123),Drama", "Cold", -123, ["drama"], ["cold"]),
    ("11,Film 1999\U0001f600,Drama", "Film 1999\U0001f600", 0, ["drama"], ["film", "1999"]),
    ("12,Warm (+123),Drama", "Warm (+123)", 123, ["drama"], ["warm"]),
    ("13,Agent (0007),Drama", "Agent (0007)", 7, ["drama"], ["agent", "0007"]),
    ("14,Heat(1995),Drama", "Heat(1995)", 1995, ["drama"], ["heat1995"]),
    ("15,Twice (1984) Told (1984),Drama", "Twice Told", 1984, ["drama"], ["twice", "told"]),
    ("16,Zero (0) Hour,Drama", "Zero Hour", 0, ["drama"], ["zero", "hour"]),
    ("17,Up (2009),|Drama||War||", "Up", 2009, ["", "drama", "", "war"], []),
    ("18,Up (2009),|", "Up", 2009, [], []),
    ("19,Up (2009),,x", "Up", 2009, [""], []),
    ("20,Up (2009),Drama|drama| War ", "Up", 2009, ["drama", "drama", " war "], []),
    ("21,Amélie Spider-Man It's (2001),Drama", "Amélie Spider-Man It's", 2001, ["drama"], ["amlie", "spiderman"]),
    ("22,İZMİR Bora Bora (2001),Drama", "İZMİR Bora Bora", 2001, ["drama"], ["izmir", "bora", "bora"]),
    ("23,ab\x0bcd ef\xa0gh ijkl\tmnop,Drama", "ab\x0bcd ef\xa0gh ijkl\tmnop", 0, ["drama"], ["abcd", "efgh", "ijkl", "mnop"]),
]

HEADER_LINES = ["movieId,title,genres", 'movieId,"anything']

# Each of these lines must fail a catalog job.
FATAL_LINES = [
    "",
    "40,Up (2009)",
    "41,Up (2009),",
    "42,Up (2009),,",
    "x,Up (2009),Drama",
    " 43,Up (2009),Drama",
    '"44",Up (2009),Drama',
    '45,12" Single (1999),Drama',
    "9223372036854775808,Up (2009),Drama",
    "movieid,title,genres",
]
