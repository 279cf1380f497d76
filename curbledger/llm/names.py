"""Reference data on names and scripts for the personal name recognizer."""

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amanda Ana Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucía Margaret Maria Marie Mary María Monika Nancy Olivia Patricia Priya Sabine
        Sarah Sofia Sophie Susan Ursula
    """,
    ("Latin", "male"): """
        Ahmed Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego François George Hans
        Henry Jacques James Javier John Joseph José Juan Jürgen Klaus Louis Luis Manuel Matthew
        Michael Miguel Mohammed Oliver Paul Peter Philippe Pierre Richard Robert Stefan Steven
        Thomas William Wolfgang
    """,
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий",
    ("Greek", "female"): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Surname suffixes that indicate gender. These are preserved in surrogate names.
GENDERED_ENDINGS = "ев ева ин ина ов ова ская ский ova ová ska ski ας ης ος ου".split()

# Classes of interchangeable characters: digits, and each script's vowels and consonants.
CHARACTER_CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnprstvwz",
    "àáâäèéêíîóôöúü",
    "аеиоуыюя",
    "бвгдзклмнпрстфхчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνπρστφχ",
)

# Fallback replacements for any other letter, selected by the first matching pattern.
SCRIPT_LETTERS = {
    r"\p{IsCyrillic}": "вклмнр",
    r"\p{IsGreek}": "κλμνρτ",
    r"\p{IsHebrew}": "אבגדהלמנרש",
    r"\p{IsArabic}": "بتحدرسعلمن",
    r"\p{IsHiragana}": "あかさたなまやらりん",
    r"\p{IsKatakana}": "アカサタナマヤラリン",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴",
    r"\p{IsHangul}": "김이박최정강조윤장임",
    r"\p{L}": "klmnrsty",
}
