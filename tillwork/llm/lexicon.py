"""Word lists for recognising names, numbers and units."""

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Claudia Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María
        Monika Natalia Olivia Priya Sabine Sarah Sophie Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François George Hans Henry
        Jacques James Javier John Joseph José Juan Jürgen Klaus Luis Matthew Michael Miguel
        Mohammed Paul Peter Pierre Richard Robert Thomas Tom William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Άννα Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Titles that precede a name.
HONORIFICS = (
    "Dr Frau Herr Madame Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Particles that appear between a given name and a family name.
NAME_PARTICLES = (
    "bin, da, de, de la, del, di, du, ibn, van, van den, van der, von".split(", ")
)

# English number words. NUMBER_WORDS excludes "one", which on its own is more often a pronoun.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "hundred thousand million billion".split()
NUMBER_WORDS = [*ONES[1:], *TEENS, *TENS, *SCALES]

# Units of length, mass, volume, time and currency, split by whether they take a regular plural.
REGULAR_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    gram kilogram ounce pound ton liter litre gallon second minute hour day week month year
    cent dollar euro degree
""".split()
OTHER_UNITS = (
    "mm cm km ft mph inch inches foot feet mg kg oz lb lbs ml percent % $ € £ ¥".split()
)

# English words that often start a sentence or follow a numeral but are not names or units.
FUNCTION_WORDS = """
    a after an and are as at before but by each every fewer find for from he her his how i if in is
    it less more of on or per she so than that the their then there they this times to was we were
    what when where which while who why with you
""".split()
