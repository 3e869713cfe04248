"""Common given names by gender and script.

Names that are mostly other words (May, Rose, Will) are left out.
"""

GIVEN_NAMES = {
    ("female", "Latin"): """
        Aaliyah Abigail Ada Adele Adriana Agata Agnes Agnieszka Aicha Aisha Alejandra Aleksandra Alessandra Alessia
        Alexandra Alexis Alice Alicia Alina Alison Allison Amalia Amanda Amelia Amelie Amina Amy Ana Anastasia
        Andrea Angela Angelica Angelina Anita Anja Anke Ann Anna Anne Annette Annie Anouk Antonella Antonia Anya
        Ashley Astrid Audrey Aurora Ayesha Ayşe Barbara Beata Beatrice Beatriz Becky Bernadette Bertha Beth Betty
        Beverly Bianca Birgit Brenda Bridget Brigitte Britta Brittany Camila Camilla Camille Carla Carmen Carol
        Carolina Caroline Carolyn Caterina Catherine Cathy Cecilia Celine Chantal Charlotte Chiara Chloe Christa
        Christiane Christina Christine Cindy Claire Clara Claudia Colette Concepción Connie Constance Cristina
        Cynthia Dagmar Daniela Danielle Deborah Debra Deepika Denise Diana Diane Dolores Donna Dora Doris Dorothea
        Dorothy Edith Eileen Elaine Eleanor Elena Eleonora Elif Elisa Elisabeth Elise Elizabeth Elke Ella Ellen
        Elsa Elżbieta Emilia Emilie Emily Emine Emma Erica Erika Esther Eugenia Eva Evelyn Ewa Fatima Fatma Federica
        Felicia Fernanda Fiona Frances Francesca Franziska Frida Gabriela Gabriele Gabrielle Gemma Geraldine
        Gertrud Gina Giovanna Gisela Giulia Gloria Graciela Greta Gudrun Guadalupe Hanna Hannah Hatice Heather Heidi
        Heike Helen Helena Helene Helga Henrietta Hilda Ida Ilse Ines Inga Ingeborg Ingrid Irena Irene Irina Iris
        Irma Isabel Isabella Isabelle Ivana Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanne Jennifer Jenny
        Jessica Jill Joan Joanna Johanna Josefa Josephine Joyce Juana Juanita Judith Judy Julia Julie Juliette
        Jutta Karen Karin Karina Karolina Katarina Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katja
        Katrin Kayla Kelly Khadija Kim Kimberly Kirsten Klara Kristen Kristin Kristina Lakshmi Lara Larissa Laura
        Lauren Layla Lea Leah Leila Lena Leonie Leslie Leticia Lina Linda Lisa Livia Liz Lois Lorena Lorraine
        Louise Lucia Lucie Lucy Luisa Luise Lydia Lynn Mabel Madeleine Magdalena Maja Małgorzata Manuela
        Mareike Margaret Margarita Marguerite Maria María Mariam Mariana Marianne Marie Marina Marion Marisa Marjorie
        Marlene Marta Martha Martina Martine Mary Maryam Mathilde Matilda Maureen Megan Meike Melanie Melissa
        Mercedes Meryem Mia Michaela Michelle Mila Mildred Miriam Mónica Monica Monika Monique Nadia Nadine Nancy
        Naomi Natalia Natalie Natasha Nathalie Nicole Nina Noemi Nora Norma Olga Olivia Pamela Paola Patricia Paula
        Pauline Penelope Petra Phyllis Pilar Priya Rachel Ramona Raquel Rebecca Regina Renata Renate Rita Roberta
        Rocío Rosa Rosalie Rosemary Roxana Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Sharon Sheila
        Shirley Sigrid Silke Silvia Simona Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stella Stephanie Susan
        Susana Susanne Suzanne Svenja Sylvia Sylvie Tamara Tania Tanja Tatiana Teresa Theresa Therese Tiffany Tina
        Tracy Ulrike Ursula Valentina Valeria Valerie Vanessa Vera Verena Veronica Véronique Victoria Viktoria
        Vivian Wanda Wendy Wilma Xenia Ximena Yasmin Yolanda Yvonne Zainab Zeynep Zoe Zofia
    """,
    ("male", "Latin"): """
        Aaron Abdul Abdullah Abraham Adam Adrian Ahmad Ahmed Ahmet Alan Albert Alberto Aldo Alejandro Aleksander
        Alessandro Alex Alexander Alexandre Alfonso Alfred Alfredo Ali Allan Allen Alvaro Amir Amit Anders Andreas
        Andrés Andres Andrew Andrzej Andy Ángel Angelo Anil Anthony Antoine Anton Antonio Armando Arnaud Arnold Arthur
        Arturo Arun Axel Barry Bartosz Bastian Ben Benedikt Benjamin Benoît Bernard Bernd Bernhard Bert Bilal Björn
        Bob Boris Brad Bradley Brandon Brendan Brent Brian Bruce Bruno Bryan Burak Calvin Carl Carlo Carlos Cedric
        César Charles Charlie Chris Christian Christoph Christophe Christopher Claude Claudio Clemens Clément
        Clifford Colin Conrad Corey Cornelius Craig Cristian Curtis Damian Damien Daniel Daniele Danny Dario
        Darren Dave David Davide Deepak Denis Dennis Derek Detlef Didier Diego Dieter Dietmar Dirk Dmitri
        Dominic Dominik Dominique Donald Douglas Duncan Dustin Dylan Eberhard Eddie Edgar Eduardo Edward
        Edwin Egon Elias Elijah Emil Emiliano Emmanuel Emre Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst
        Ethan Étienne Eugene Fabian Fabio Federico Felipe Felix Ferdinand Fernando Filip Florian Francesco Francis
        Francisco François Frank Franz Fred Frederick Frédéric Fredrik Friedrich Fritz Gabriel Gareth Gary Gavin
        Geoffrey Georg George Georges Gerald Gerard Gérard Gerardo Gerhard Gert Giacomo Gianluca Gilbert Gilles
        Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregor Gregory Grzegorz Guido Guillaume Guillermo
        Günter Günther Gustav Gustavo Hamza Hans Harald Harold Harry Hartmut Hasan Hassan Hector Heiko Heinrich
        Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Holger Horst Howard Hubert Hugh Hugo Hüseyin Hussein
        Ian Ibrahim Ignacio İbrahim Igor Ingo Isaac Ismail Ivan Jaap Jacek Jack Jacob Jacques Jaime Jakob Jakub
        James Jamie Jan Jared Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy
        Joachim João Joaquín Jochen Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jörg Jorge José
        Jose Josef Joseph Joshua Juan Julian Julien Julio Jürgen Justin Kai Karim Karl Karsten Keith Ken Kenneth
        Kevin Khaled Klaus Konrad Krzysztof Kumar Kurt Kyle Larry Lars Laurence Laurent Lawrence Lee Leo Leon
        Leonard Leonardo Leroy Lewis Liam Logan Lorenz Lorenzo Lothar Louis Luc Luca Lucas Ludwig Luigi Luis Luiz
        Lukas Łukasz Maciej Magnus Mahmoud Manfred Manuel Marc Marcel Marcin Marco Marcos Marcus Marek Mario Marius
        Mark Marko Markus Martin Marvin Massimo Mateusz Mathias Mathieu Matteo Matthew Matthias Maurice Mauro Max
        Maximilian Mehmet Melvin Michael Michał Michel Michele Miguel Mike Mikhail Milan Mohamed Mohammad Mohammed
        Moritz Muhammad Murat Mustafa Nathan Nathaniel Neil Nicholas Nick Nicola Nicolas Nicolás Niels Nigel Niklas
        Nikolai Nikolaus Nils Noah Norbert Norman Olaf Oliver Olivier Omar Oscar Oskar Osman Otto Pablo Paolo Pascal
        Patrick Patrik Paul Paulo Paweł Pedro Pete Peter Phil Philip Philipp Philippe Phillip Pierre Piotr Rafael
        Rafał Rahul Rainer Raj Rajesh Ralf Ralph Ramón Randy Raphael Raúl Ravi Raymond Reinhard Rémi Renato René
        Ricardo Riccardo Richard Rick Rob Robert Roberto Rodrigo Roger Roland Rolf Roman Ron Ronald Rory Ross Roy
        Ruben Rubén Rudolf Russell Ryan Sam Samir Samuel Sandeep Sanjay Santiago Scott Sean Sebastian Sébastien
        Sergio Seth Shane Shaun Siegfried Simon Stanisław Stanley Stefan Stefano Steffen Stephan Stephen Steve Steven
        Stuart Suresh Sven Ted Terry Theo Theodor Theodore Thibault Thomas Thorsten Tim Timothy Tobias Todd Tom
        Tomás Tomasz Tommy Tony Torsten Travis Trevor Tyler Udo Ulrich Umberto Uwe Valentin Vicente Victor Vijay
        Viktor Vincent Vincenzo Vladimir Volker Walter Warren Wayne Werner Wilhelm William Willy Wojciech Wolfgang
        Xavier Yannick Yusuf Yves Zachary
    """,
    ("female", "Cyrillic"): """
        Александра Алёна Алина Алиса Алла Анастасия Ангелина Анжела Анна Антонина Валентина Валерия Варвара Вера
        Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина
        Карина Кира Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Милана Надежда Наталия
        Наталья Нина Оксана Олена Олеся Ольга Полина Раиса Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия
        Яна
    """,
    ("male", "Cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий
        Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Давид
        Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марат Матвей Михаил
        Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Филипп Эдуард
        Юрий Яков Ярослав
    """,
    ("female", "Greek"): """
        Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Αντωνία Αργυρώ Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη
        Ελένη Ελευθερία Ελπίδα Ευαγγελία Ευγενία Ζωή Θεοδώρα Ιωάννα Καλλιόπη Κατερίνα Κωνσταντίνα Μαργαρίτα Μαρία
        Μαρίνα Νίκη Όλγα Παναγιώτα Παρασκευή Σοφία Σταυρούλα Στέλλα Φωτεινή Χριστίνα Χρυσούλα
    """,
    ("male", "Greek"): """
        Αθανάσιος Αλέξανδρος Αλέξης Αναστάσιος Ανδρέας Αντώνης Απόστολος Άρης Βαγγέλης Βασίλης Γεώργιος Γιάννης
        Γιώργος Γρηγόρης Δημήτρης Δημήτριος Ευάγγελος Ηλίας Θανάσης Θεόδωρος Θωμάς Ιωάννης Κυριάκος Κωνσταντίνος
        Κώστας Λεωνίδας Μανώλης Μάριος Μιχάλης Νικόλαος Νίκος Παναγιώτης Παύλος Πέτρος Σπύρος Σταύρος Στέλιος
        Στέφανος Σωτήρης Φώτης Χαράλαμπος Χρήστος
    """,
}
